-- uses: single_primary_address
SELECT c.customer_id, email, count(*) AS order_count, max(order_date) AS last_order_date,
       (SELECT count(*) FROM single_primary_address a WHERE a.customer_id = c.customer_id) AS address_count
FROM customers c
JOIN shop_orders USING (customer_id)
WHERE NOT is_blocked AND c.customer_id NOT IN (SELECT customer_id FROM single_primary_address WHERE is_primary)
GROUP BY c.customer_id, email
