-- uses: import_values
SELECT seq, target_table, column_name, kind FROM import_values WHERE kind IN ('omitted', 'null')
