-- uses: checked_imports
WITH sent AS (
    SELECT *, fields['customer_id']::BIGINT AS customer_id, fields['is_primary'] = '1' AS flag
    FROM checked_imports
    WHERE target_table = 'addresses'
), loaded AS (
    SELECT seq,
           (SELECT coalesce(max(address_id), 0) FROM address_changes) + row_number() OVER (ORDER BY seq)
               AS address_id,
           customer_id,
           fields['zipcode'] AS zipcode,
           if(flag, seq = max(seq) FILTER (flag) OVER (PARTITION BY customer_id), flag) AS is_primary
    FROM sent SEMI JOIN customers USING (customer_id)
)
SELECT seq, coalesce(fault, if(loaded.seq IS NULL, 'orphan', NULL)) AS reason, loaded.* EXCLUDE (seq)
FROM sent
LEFT JOIN loaded USING (seq)
