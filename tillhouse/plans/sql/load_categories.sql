-- uses: checked_imports
WITH RECURSIVE sent AS (
    SELECT seq, fault, fields['category_id']::BIGINT AS category_id, fields['category_name'] AS category_name,
           fields['parent_id']::BIGINT AS parent_id
    FROM checked_imports
    WHERE target_table = 'categories'
), candidates AS (
    FROM sent ANTI JOIN categories USING (category_id)
    WHERE fault IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY category_id)
), orphans(category_id) AS (
    SELECT category_id
    FROM candidates
    WHERE parent_id NOT IN (SELECT category_id FROM categories UNION SELECT category_id FROM candidates)
    UNION
    SELECT c.category_id FROM candidates c JOIN orphans o ON c.parent_id = o.category_id
)
SELECT seq,
       coalesce(sent.fault, CASE WHEN c.seq IS NULL THEN 'duplicate' WHEN loaded.seq IS NULL THEN 'orphan' END)
           AS reason,
       loaded.category_id, loaded.category_name, loaded.parent_id
FROM sent
LEFT JOIN candidates c USING (seq)
LEFT JOIN (FROM candidates ANTI JOIN orphans USING (category_id)) loaded USING (seq)
