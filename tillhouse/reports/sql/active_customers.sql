-- uses: active_customer_orders
SELECT DISTINCT * FROM active_customer_orders
