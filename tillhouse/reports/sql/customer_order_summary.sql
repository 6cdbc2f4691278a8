-- uses: paid_lines
WITH spaced AS (
    SELECT *, order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders
)
SELECT c.customer_id,
       count(order_id) AS order_count,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       median(gap::DOUBLE) AS median_gap_days,
       (SELECT coalesce(sum(line_profit), 0) FROM paid_lines l WHERE l.customer_id = c.customer_id) AS profit
FROM customers c
LEFT JOIN spaced USING (customer_id)
GROUP BY c.customer_id
