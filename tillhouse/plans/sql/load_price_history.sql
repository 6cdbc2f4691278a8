-- uses: checked_imports
WITH sent AS (
    SELECT *, fields['product_id']::BIGINT AS product_id FROM checked_imports WHERE target_table = 'price_history'
), loaded AS (
    SELECT seq, product_id,
           fields['price_date']::TIMESTAMP AS price_date,
           fields['shipping_price']::DECIMAL(10, 2) AS shipping_price,
           fields['selling_price']::DECIMAL(10, 2) AS selling_price
    FROM sent SEMI JOIN products USING (product_id)
)
SELECT seq, coalesce(fault, if(loaded.seq IS NULL, 'orphan', NULL)) AS reason, loaded.* EXCLUDE (seq)
FROM sent
LEFT JOIN loaded USING (seq)
