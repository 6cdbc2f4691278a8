-- uses: checked_imports
WITH sent AS (
    SELECT *, fields['category_id']::BIGINT AS category_id FROM checked_imports WHERE target_table = 'products'
), loaded AS (
    SELECT seq,
           (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY seq) AS product_id,
           fields['product_name'] AS product_name,
           fields['shipping_price']::DECIMAL(10, 2) AS shipping_price,
           fields['selling_price']::DECIMAL(10, 2) AS selling_price,
           category_id
    FROM sent SEMI JOIN categories USING (category_id)
)
SELECT seq, coalesce(fault, if(loaded.seq IS NULL, 'orphan', NULL)) AS reason, loaded.* EXCLUDE (seq)
FROM sent
LEFT JOIN loaded USING (seq)
