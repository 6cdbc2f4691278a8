SELECT address_id, customer_id, address_line1, address_line2, city, country, zipcode,
       if(is_primary, seq = last_claim, is_primary) AS is_primary
FROM (SELECT *, max(seq) FILTER (is_primary) OVER (PARTITION BY customer_id) AS last_claim FROM address_changes)
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY seq DESC) = 1
