-- uses: paid_lines
SELECT ['month_category', 'month', 'category', 'total'][grouping(month_start, category_id) + 1] AS grain,
       month_start, category_id,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(line_revenue) AS revenue,
       sum(line_profit) AS profit
FROM paid_lines
GROUP BY CUBE (month_start, category_id)
HAVING count(*) > 0
