-- uses: import_events, import_values
SELECT seq, sent_at, e.target_table, fields,
       CASE WHEN e.target_table = 'other' THEN 'unknown_target'
            WHEN object IS NULL THEN 'malformed'
            WHEN lacks THEN 'missing'
            WHEN faults > 0 THEN 'unfit' END AS fault
FROM import_events e
LEFT JOIN (
    SELECT seq, bool_or(kind IN ('omitted', 'null')) AS lacks, count(kind) AS faults,
           if(count(kind) = 0, map_from_entries(list((column_name, value))), NULL) AS fields
    FROM import_values
    GROUP BY seq
) USING (seq)
