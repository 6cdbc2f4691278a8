-- uses: request_entries, judged_requests
SELECT e.*, order_id FROM request_entries e JOIN judged_requests USING (request_id) WHERE reason IS NULL
