-- uses: single_primary_address, stored_category_links
WITH named(child_table, child_column, missing_key) AS (
    SELECT 'addresses', 'customer_id', customer_id::VARCHAR FROM single_primary_address
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'categories', 'parent_id', parent_id FROM categories WHERE parent_id IS NOT NULL
    UNION ALL SELECT 'products', 'category_id', category_id FROM products
    UNION ALL SELECT 'category_characteristics', 'characteristic_id', characteristic_id FROM stored_category_links
    UNION ALL SELECT 'product_characteristics', 'product_id', product_id FROM product_characteristics
    UNION ALL SELECT 'product_characteristics', 'characteristic_id', characteristic_id FROM product_characteristics
    UNION ALL SELECT 'order_details', 'order_id', order_id FROM order_details
    UNION ALL SELECT 'order_details', 'product_id', product_id FROM order_details
    UNION ALL SELECT 'price_history', 'product_id', product_id FROM price_history
), existing(child_column, missing_key) AS (
    SELECT 'customer_id', customer_id::VARCHAR FROM customers
    UNION ALL SELECT unnest(['parent_id', 'category_id']), category_id FROM categories
    UNION ALL SELECT 'characteristic_id', characteristic_id FROM characteristic_values
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'order_id', order_id FROM shop_orders
)
SELECT *, count(*) AS row_count FROM named ANTI JOIN existing USING (child_column, missing_key) GROUP BY ALL
