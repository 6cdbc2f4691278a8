-- uses: save_orders
SELECT request_id, order_id, customer_id, order_date, order_status FROM save_orders WHERE reason IS NULL
