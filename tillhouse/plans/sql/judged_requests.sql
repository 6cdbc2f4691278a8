-- uses: request_entries
WITH faults AS (
    SELECT request_id,
           min(line_number) FILTER (product_id IS NULL OR quantity IS NULL OR characteristic_id IS NULL) AS blank,
           min(line_number) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS no_product,
           min(line_number) FILTER (characteristic_id NOT IN (SELECT characteristic_id FROM characteristic_values))
               AS no_value
    FROM request_entries
    GROUP BY request_id
)
SELECT request_id, requested_at, customer_id,
       CASE WHEN is_blocked THEN 'blocked_customer'
            WHEN email IS NULL THEN 'unknown_customer'
            WHEN blank IS NOT NULL THEN 'null_line_field'
            WHEN no_product IS NOT NULL THEN 'unknown_product'
            WHEN no_value IS NOT NULL THEN 'unknown_characteristic' END AS reason,
       if(reason LIKE '%customer', NULL, coalesce(blank, no_product, no_value)) AS fault_line,
       left(md5(request_id::VARCHAR), 14) || lpad(lower(hex(request_id)), 16, '0') AS digits,
       concat_ws('-', digits[1:8], digits[9:12], '8' || digits[13:15], '8' || digits[16:18], digits[19:]) AS order_id
FROM (SELECT DISTINCT request_id, requested_at, customer_id FROM order_requests)
LEFT JOIN customers USING (customer_id)
LEFT JOIN faults USING (request_id)
