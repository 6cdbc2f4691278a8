WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM shop_orders GROUP BY 1)
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customer_count,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM shop_orders
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
