-- uses: sold_lines
SELECT category_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       max(order_date) AS last_order_date
FROM sold_lines
SEMI JOIN categories USING (category_id)
WHERE order_date >= TIMESTAMP '2022-01-01'
GROUP BY ALL
