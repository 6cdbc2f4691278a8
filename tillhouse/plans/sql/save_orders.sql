-- uses: judged_requests, accepted_entries
SELECT request_id, customer_id, reason,
       if(reason IS NULL, r.order_id, NULL) AS order_id,
       if(reason IS NULL, requested_at, NULL) AS order_date,
       if(reason IS NULL, 'Received', NULL) AS order_status,
       (SELECT count(*) FROM accepted_entries e WHERE e.request_id = r.request_id) AS line_count
FROM judged_requests r
