-- uses: paid_lines, category_closure
SELECT ancestor_id AS category_id,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_profit), 0) AS profit,
       coalesce(sum(line_profit) FILTER (depth = 0), 0) AS own_profit
FROM category_closure
LEFT JOIN paid_lines USING (category_id)
GROUP BY ancestor_id
