SELECT request_id, seq, requested_at, line_number::INTEGER AS line_number,
       entry.product_id, entry.quantity, entry.characteristic_id
FROM (
    SELECT *, unnest(basket) AS entry, generate_subscripts(basket, 1) AS line_number
    FROM (SELECT DISTINCT * FROM order_requests)
)
