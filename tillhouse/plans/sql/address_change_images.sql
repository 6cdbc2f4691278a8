-- uses: single_primary_address
WITH earlier AS (
    SELECT address_id, customer_id, address_line1, address_line2, city, country, zipcode,
           if(is_primary, seq = max(seq) FILTER (is_primary) OVER (PARTITION BY customer_id), is_primary) AS flag
    FROM address_changes
    WHERE changed_at < TIMESTAMP '2023-01-01'
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY seq DESC) = 1
)
SELECT address_id,
       o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.address_line1 AS old_address_line1, n.address_line1 AS new_address_line1,
       o.address_line2 AS old_address_line2, n.address_line2 AS new_address_line2,
       o.city AS old_city, n.city AS new_city,
       o.country AS old_country, n.country AS new_country,
       o.zipcode AS old_zipcode, n.zipcode AS new_zipcode,
       o.flag AS old_is_primary, n.is_primary AS new_is_primary
FROM (FROM earlier EXCEPT FROM single_primary_address) o
JOIN single_primary_address n USING (address_id)
