-- uses: checked_imports
SELECT sent_at::DATE AS sent_day, target_table, coalesce(fault, 'staged') AS outcome, count(*) AS row_count
FROM checked_imports
GROUP BY ALL
