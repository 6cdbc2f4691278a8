-- uses: paid_lines, single_primary_address
SELECT lower(trim(a.country, ' ')) AS country, lower(trim(a.city, ' ')) AS city,
       count(DISTINCT l.customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count,
       sum(line_profit) AS profit
FROM paid_lines l
LEFT JOIN single_primary_address a ON a.customer_id = l.customer_id AND a.is_primary
GROUP BY ALL
