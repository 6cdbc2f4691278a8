-- uses: import_values
SELECT *
FROM (
    SELECT 'stored' AS origin, order_id AS record_id, order_status FROM shop_orders
    UNION ALL
    SELECT 'import', seq::VARCHAR, value FROM import_values WHERE column_name = 'order_status'
)
WHERE lower(rtrim(order_status, ' ')) NOT IN ('received', 'unpaid', 'payment approved', 'prepared to ship', 'shipped')
