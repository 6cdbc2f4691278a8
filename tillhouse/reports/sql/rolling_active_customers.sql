WITH activity AS (
    SELECT DISTINCT customer_id, order_date::DATE AS order_day
    FROM shop_orders
    JOIN customers USING (customer_id)
    WHERE NOT is_blocked
), calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS activity_day
    FROM activity
)
SELECT activity_day,
       count(DISTINCT customer_id) FILTER (order_day = activity_day) AS active_1d,
       count(DISTINCT customer_id) FILTER (order_day > activity_day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM calendar
LEFT JOIN activity ON order_day BETWEEN activity_day - 29 AND activity_day
GROUP BY ALL
