SELECT product_id, product_name, product_name AS other_product_name, count(*) AS line_count
FROM order_details
JOIN products USING (product_id)
GROUP BY ALL
