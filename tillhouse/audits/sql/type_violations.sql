-- uses: import_events, import_values
SELECT seq, target_table, column_name, kind FROM import_values WHERE kind NOT IN ('omitted', 'null')
UNION ALL
SELECT seq, target_table, 'payload', 'malformed' FROM import_events WHERE object IS NULL AND target_table <> 'other'
