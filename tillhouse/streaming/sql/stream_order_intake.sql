-- uses: save_orders, accepted_entries
SELECT request_id, reason, order_date, order_status, line_count,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM accepted_entries e WHERE e.request_id = r.request_id) AS units
FROM save_orders r
