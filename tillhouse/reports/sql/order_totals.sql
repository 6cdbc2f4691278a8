-- uses: sold_lines
SELECT order_id, o.customer_id, o.order_date,
       count(product_id) AS line_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0) AS revenue,
       coalesce(sum(line_profit), 0) AS profit
FROM shop_orders o
LEFT JOIN sold_lines USING (order_id)
GROUP BY ALL
