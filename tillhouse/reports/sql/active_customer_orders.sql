SELECT customer_id, first_name, last_name, email
FROM shop_orders
JOIN customers USING (customer_id)
WHERE NOT is_blocked
