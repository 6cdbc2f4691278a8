-- uses: request_entries
SELECT *, quantity * selling_price::DECIMAL(38, 2) AS line_value
FROM (
    SELECT request_id, line_number, e.product_id, quantity,
           coalesce(arg_max(u.selling_price, u.seq), p.selling_price) AS selling_price
    FROM request_entries e
    JOIN products p USING (product_id)
    LEFT JOIN product_updates u ON u.product_id = e.product_id AND changed_at <= requested_at
    GROUP BY request_id, line_number, e.product_id, quantity, p.selling_price
)
