-- uses: sold_lines, category_closure
SELECT product_id, product_name, category_id, depth, order_date, order_id
FROM sold_lines
JOIN category_closure USING (category_id)
WHERE ancestor_id = 1 AND order_date >= TIMESTAMP '2022-01-01'
