-- uses: sold_lines
SELECT month_start,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(line_revenue) AS revenue
FROM sold_lines
GROUP BY ALL
