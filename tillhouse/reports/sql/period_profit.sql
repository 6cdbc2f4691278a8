-- uses: paid_lines
SELECT sum(line_profit) AS profit
FROM paid_lines
WHERE order_date BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-12-31'
