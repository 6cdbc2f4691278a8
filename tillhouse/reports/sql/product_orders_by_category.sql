-- uses: sold_lines
SELECT product_id, product_name, order_date, order_id
FROM sold_lines
WHERE category_id = 1 AND order_date >= TIMESTAMP '2022-01-01'
