WITH last_claims AS (
    SELECT order_id, order_date, seq, address_id, city, country, zipcode
    FROM shop_orders
    JOIN address_changes USING (customer_id)
    WHERE is_primary AND changed_at <= order_date
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), standing AS (
    FROM last_claims c
    ANTI JOIN address_changes l ON l.address_id = c.address_id AND l.seq > c.seq AND l.changed_at <= order_date
)
SELECT order_id, customer_id, address_id, city, country, zipcode
FROM shop_orders
LEFT JOIN standing USING (order_id)
