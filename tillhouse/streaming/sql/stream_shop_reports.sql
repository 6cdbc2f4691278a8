-- uses: judged_requests, accepted_entries
WITH headers AS (
    SELECT order_id, customer_id, order_date, order_status FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, requested_at, 'Payment Approved' FROM judged_requests WHERE reason IS NULL
), all_lines AS (
    FROM (SELECT order_id, product_id, quantity FROM order_details
          UNION ALL
          SELECT order_id, product_id, quantity FROM accepted_entries)
    JOIN products USING (product_id)
)
SELECT 'active_customer_orders' AS report, customer_id::VARCHAR AS item, count(*)::DECIMAL(38, 2) AS amount
FROM headers JOIN customers USING (customer_id) WHERE NOT is_blocked GROUP BY customer_id
UNION ALL
SELECT 'product_orders_by_category', product_id::VARCHAR, count(*)
FROM all_lines JOIN headers USING (order_id) WHERE category_id = 1 AND order_date >= '2022-01-01' GROUP BY product_id
UNION ALL
SELECT 'best_sellers', product_name, sum(quantity)::BIGINT FROM all_lines GROUP BY product_name
UNION ALL
SELECT 'period_profit', 'total', sum(quantity::DECIMAL(20) * (selling_price - shipping_price))
FROM all_lines JOIN headers USING (order_id)
WHERE lower(rtrim(order_status, ' ')) = 'payment approved' AND order_date BETWEEN '2022-01-01' AND '2023-04-01'
