-- uses: checked_imports
WITH sent AS (
    SELECT *, lower(rtrim(fields['email'], ' ')) AS email_key FROM checked_imports WHERE target_table = 'customers'
), firsts AS (
    FROM sent
    WHERE fault IS NULL AND email_key NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
    QUALIFY seq = min(seq) OVER (PARTITION BY email_key)
), loaded AS (
    SELECT seq,
           (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY seq) AS customer_id,
           fields['created_at']::TIMESTAMP AS created_at,
           fields['first_name'] AS first_name,
           fields['last_name'] AS last_name,
           fields['email'] AS email,
           fields['is_blocked'] = '1' AS is_blocked
    FROM firsts
)
SELECT seq, coalesce(fault, if(loaded.seq IS NULL, 'duplicate', NULL)) AS reason, loaded.* EXCLUDE (seq)
FROM sent
LEFT JOIN loaded USING (seq)
