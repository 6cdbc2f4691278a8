-- uses: active_customer_orders
SELECT *, count(*) AS order_count FROM active_customer_orders GROUP BY ALL
