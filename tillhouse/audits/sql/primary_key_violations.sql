-- uses: import_values, stored_category_links
WITH sent AS (
    SELECT target_table,
           max(lower(value)) FILTER (column_name = 'order_id') AS order_key,
           max(try_cast(value AS BIGINT)) FILTER (column_name = 'category_id')::VARCHAR AS category_key,
           max(try_cast(value AS BIGINT)) FILTER (column_name = 'product_id')::VARCHAR AS product_key,
           max(try_cast(value AS BIGINT)) FILTER (column_name = 'characteristic_id')::VARCHAR AS value_key
    FROM import_values
    WHERE kind IS NULL
    GROUP BY seq, target_table
), held(table_name, key_text, is_stored) AS (
    SELECT target_table,
           CASE target_table WHEN 'categories' THEN category_key
                             WHEN 'shop_orders' THEN order_key
                             WHEN 'product_characteristics' THEN product_key || ',' || value_key
                             WHEN 'category_characteristics' THEN category_key || ',' || value_key END,
           false
    FROM sent
    UNION ALL SELECT 'categories', category_id::VARCHAR, true FROM categories
    UNION ALL SELECT 'shop_orders', lower(order_id), true FROM shop_orders
    UNION ALL
    SELECT 'product_characteristics', product_id || ',' || characteristic_id, true FROM product_characteristics
    UNION ALL
    SELECT 'category_characteristics', category_id || ',' || characteristic_id, true FROM stored_category_links
)
SELECT table_name, key_text,
       count(*) FILTER (is_stored) AS stored_count, count(*) FILTER (NOT is_stored) AS import_count
FROM held
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
