-- uses: accepted_entries
SELECT order_id, product_id, quantity FROM accepted_entries
