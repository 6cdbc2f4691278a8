-- uses: checked_imports, stored_category_links
WITH sent AS (
    SELECT seq, target_table, fault, coalesce(fields['product_id'], fields['category_id'])::BIGINT AS holder,
           fields['characteristic_id']::BIGINT AS held
    FROM checked_imports
    WHERE target_table IN ('product_characteristics', 'category_characteristics')
), holders(target_table, holder, is_known) AS (
    SELECT 'product_characteristics', product_id, true FROM products
    UNION ALL SELECT 'category_characteristics', category_id, true FROM categories
), stored(target_table, holder, held, is_stored) AS (
    SELECT 'product_characteristics', *, true FROM product_characteristics
    UNION ALL SELECT 'category_characteristics', *, true FROM stored_category_links
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN is_known IS NULL OR held NOT IN (SELECT characteristic_id FROM characteristic_values)
                       THEN 'orphan'
                   WHEN is_stored OR seq > min(seq) OVER (PARTITION BY target_table, holder, held)
                       THEN 'duplicate' END AS reason
    FROM sent
    LEFT JOIN holders USING (target_table, holder)
    LEFT JOIN stored USING (target_table, holder, held)
)
SELECT seq, target_table, reason,
       if(reason IS NULL, holder, NULL) AS owner_id, if(reason IS NULL, held, NULL) AS characteristic_id
FROM judged
