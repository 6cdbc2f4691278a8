-- uses: single_primary_address
WITH aged AS (
    SELECT *, order_date < '2022-01-01' AND lower(rtrim(order_status, ' ')) = 'shipped' AS is_old FROM shop_orders
), reviewed AS (
    SELECT customer_id, customer_id IN (SELECT customer_id FROM aged WHERE NOT is_old) AS is_named
    FROM customers WHERE created_at < '2022-01-01'
)
SELECT 'shop_orders' AS table_name, order_id AS row_key, 'archived' AS outcome, count(product_id) AS child_rows
FROM aged LEFT JOIN order_details USING (order_id) WHERE is_old GROUP BY order_id
UNION ALL
SELECT 'customers', customer_id::VARCHAR, if(is_named, 'referenced', 'erased'), if(is_named, 0, count(address_id))
FROM reviewed LEFT JOIN single_primary_address USING (customer_id) GROUP BY customer_id, is_named
