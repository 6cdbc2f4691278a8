WITH claims AS (
    SELECT DISTINCT seq, customer_id, address_id, city, country, changed_at AS valid_from
    FROM address_changes
    WHERE is_primary
), periods AS (
    SELECT *, least(
        (SELECT min(changed_at) FROM address_changes l WHERE l.seq > c.seq AND l.address_id = c.address_id),
        (SELECT min(valid_from) FROM claims l WHERE l.seq > c.seq AND l.customer_id = c.customer_id)
    ) AS valid_to
    FROM claims c
)
SELECT * FROM periods WHERE valid_to IS NULL OR valid_to > valid_from
