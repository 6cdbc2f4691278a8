SELECT product_name, sum(quantity)::BIGINT AS total_quantity
FROM order_details
JOIN products USING (product_id)
GROUP BY ALL
