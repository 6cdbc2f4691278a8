-- uses: single_primary_address
WITH RECURSIVE homes AS (
    SELECT customer_id,
           [lower(trim(part, ' ')) FOR part IN [address_line1, city, country, zipcode]] AS home
    FROM single_primary_address SEMI JOIN customers USING (customer_id)
), housemates AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY home) AS other_id FROM homes
), links AS (
    FROM housemates UNION SELECT other_id, customer_id FROM housemates
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE other_id > origin
)
SELECT customer_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (is_blocked) OVER (PARTITION BY group_id) AS blocked_count
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN customers USING (customer_id)
