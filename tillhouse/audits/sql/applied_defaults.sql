-- uses: import_events
SELECT seq, target_table, column_name, if(column_name LIKE 'is%', 'false', sent_at::VARCHAR) AS default_value
FROM import_events
JOIN (VALUES
    ('customers', 'created_at'), ('customers', 'is_blocked'), ('addresses', 'is_primary'),
    ('shop_orders', 'order_date')
) defaults(target_table, column_name) USING (target_table)
WHERE NOT json_exists(object, '$.' || column_name)
