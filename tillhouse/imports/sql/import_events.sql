SELECT DISTINCT seq, sent_at,
       if(target_table IN ('customers', 'addresses', 'categories', 'characteristic_values',
                           'category_characteristics', 'products', 'product_characteristics', 'shop_orders',
                           'order_details', 'price_history'), target_table, 'other') AS target_table,
       if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
FROM import_rows
