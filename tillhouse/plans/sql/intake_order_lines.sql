-- uses: accepted_entries
SELECT request_id, line_number, order_id, product_id, quantity FROM accepted_entries
