-- uses: import_values
SELECT lower(rtrim(email, ' ')) AS email_key, count(customer_id) AS stored_count, count(seq) AS import_count
FROM (FROM customers UNION ALL BY NAME SELECT seq, value AS email FROM import_values WHERE column_name = 'email')
WHERE email IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
