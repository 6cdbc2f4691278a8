WITH statuses AS (
    SELECT *, lower(rtrim(order_status, ' ')) AS status FROM shop_orders
), accounts AS (
    SELECT *, last_name || '@blocked.example' AS new_email,
           customer_id IN (SELECT customer_id FROM statuses WHERE status = 'unpaid' GROUP BY ALL HAVING count(*) >= 3) AS owes
    FROM customers
), emails AS (
    SELECT *, CASE WHEN length(new_email) > 255 THEN 'unfit'
                   WHEN EXISTS (FROM customers other WHERE other.customer_id != accounts.customer_id
                                                       AND lower(rtrim(other.email, ' ')) = lower(new_email))
                        THEN 'duplicate' END AS fault
    FROM accounts WHERE is_blocked OR owes
), repriced AS (
    SELECT *, product_name || ' - Changed Price' AS new_name,
           if(length(new_name) > 50 OR selling_price > 99999998.99, 'unfit', NULL) AS reason
    FROM products
)
SELECT 1 AS statement_no, order_id AS row_key, NULL::VARCHAR AS reason, 'Payment Approved' AS value_after
FROM statuses WHERE status = 'received'
UNION ALL
SELECT 2, order_id, 'bad_status', order_status FROM statuses WHERE status = 'unpaid'
UNION ALL
SELECT 3, customer_id::VARCHAR, NULL, 'true' FROM accounts WHERE owes
UNION ALL
SELECT 4, customer_id::VARCHAR, reason, if(reason IS NULL, new_email, email)
FROM (SELECT *, coalesce(fault, if(customer_id > min(customer_id) OVER (PARTITION BY lower(new_email), fault),
                                   'duplicate', NULL)) AS reason
      FROM emails)
UNION ALL
SELECT 5, product_id::VARCHAR, reason, if(reason IS NULL, new_name, product_name) FROM repriced
UNION ALL
SELECT 6, product_id::VARCHAR,
       CASE WHEN parent_id IS NULL THEN 'missing'
            WHEN known_id IS NULL THEN 'orphan' END AS reason,
       if(reason IS NULL, parent_id, category_id)::VARCHAR
FROM products
LEFT JOIN categories USING (category_id)
LEFT JOIN (SELECT category_id AS known_id FROM categories) ON known_id = parent_id
