-- uses: paid_lines
SELECT product_id, profit,
       row_number() OVER by_profit AS profit_rank,
       sum(profit) OVER by_profit AS cumulative_profit,
       CASE WHEN (cumulative_profit - profit) * 100 < sum(profit) OVER () * 80 THEN 'A'
            WHEN (cumulative_profit - profit) * 100 < sum(profit) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(line_profit) AS profit FROM paid_lines GROUP BY ALL)
WHERE profit > 0
WINDOW by_profit AS (ORDER BY profit DESC, product_id)
