-- uses: category_paths
SELECT product_id, product_name, selling_price, breadcrumb,
       count(characteristic_id) AS characteristic_count,
       coalesce(string_agg(characteristic_type || '=' || characteristic_name, '; ' ORDER BY characteristic_id), '')
           AS characteristic_text
FROM products
LEFT JOIN category_paths USING (category_id)
LEFT JOIN (SELECT DISTINCT * FROM product_characteristics JOIN characteristic_values USING (characteristic_id))
    USING (product_id)
GROUP BY ALL
