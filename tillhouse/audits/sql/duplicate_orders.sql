SELECT order_id, customer_id, order_date, lag(order_id) OVER same_basket AS previous_order_id
FROM shop_orders
JOIN (SELECT order_id, list_sort(list((product_id, quantity))) AS basket FROM order_details GROUP BY ALL)
    USING (order_id)
WINDOW same_basket AS (PARTITION BY customer_id, basket ORDER BY order_date, order_id)
QUALIFY order_date <= lag(order_date) OVER same_basket + INTERVAL 10 MINUTES
