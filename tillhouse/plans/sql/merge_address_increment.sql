WITH views AS (
    SELECT 'before' AS state, * FROM address_changes WHERE changed_at < TIMESTAMP '2023-01-01'
    UNION ALL
    SELECT 'after', * FROM address_changes
), states AS (
    SELECT state, seq, address_id, customer_id, [address_line1, address_line2, city, country, zipcode] AS texts,
           if(is_primary, seq = max(seq) FILTER (is_primary) OVER (PARTITION BY state, customer_id), is_primary)
               AS flag
    FROM views
    QUALIFY row_number() OVER (PARTITION BY state, address_id ORDER BY seq DESC) = 1
)
SELECT a.address_id,
       CASE WHEN b.seq IS NULL THEN 'insert' WHEN a.seq = b.seq THEN 'demote' ELSE 'update' END AS action,
       a.customer_id, b.flag AS was_primary, a.flag AS is_primary
FROM states a
LEFT JOIN states b ON b.address_id = a.address_id AND b.state = 'before'
WHERE a.state = 'after' AND (a.customer_id, a.texts, a.flag) IS DISTINCT FROM (b.customer_id, b.texts, b.flag)
