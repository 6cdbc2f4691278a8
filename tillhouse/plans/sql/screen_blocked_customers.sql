SELECT DISTINCT request_id, customer_id, email IS NOT NULL AS customer_known, is_blocked IS TRUE AS was_blocked
FROM order_requests
LEFT JOIN customers USING (customer_id)
