-- uses: sold_lines
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY units DESC) AS sales_rank
    FROM (SELECT month_start, product_id, sum(quantity)::BIGINT AS units FROM sold_lines GROUP BY ALL)
)
SELECT this.*, earlier.sales_rank AS previous_rank, earlier.units AS previous_units
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.product_id = this.product_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.sales_rank <= 20
