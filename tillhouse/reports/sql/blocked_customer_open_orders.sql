-- uses: order_totals
SELECT o.*, revenue AS order_value
FROM shop_orders o
JOIN customers USING (customer_id)
JOIN order_totals USING (order_id)
WHERE is_blocked AND lower(rtrim(order_status, ' ')) <> 'shipped'
