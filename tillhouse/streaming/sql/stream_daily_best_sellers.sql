-- uses: accepted_entries
SELECT order_day,
       row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product_id)::INTEGER AS sales_rank,
       product_id, units
FROM (
    SELECT requested_at::DATE AS order_day, product_id, sum(quantity)::BIGINT AS units
    FROM accepted_entries
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
