-- uses: sold_lines
SELECT product_id, p.product_name, p.category_id, count(order_id) AS line_count, max(order_date) AS last_order_date
FROM products p
LEFT JOIN sold_lines USING (product_id)
GROUP BY ALL
HAVING count(*) FILTER (order_date >= TIMESTAMP '2022-10-03') = 0
