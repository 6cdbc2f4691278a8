-- uses: checked_imports
SELECT seq, fault AS reason,
       if(fault IS NULL, (SELECT coalesce(max(characteristic_id), 0) FROM characteristic_values)
                         + row_number() OVER (PARTITION BY fault ORDER BY seq), NULL) AS characteristic_id,
       fields['characteristic_type'] AS characteristic_type,
       fields['characteristic_name'] AS characteristic_name
FROM checked_imports
WHERE target_table = 'characteristic_values'
