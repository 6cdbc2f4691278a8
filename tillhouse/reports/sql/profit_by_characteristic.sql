-- uses: paid_lines
SELECT characteristic_id, characteristic_type, characteristic_name,
       count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(line_profit) AS profit
FROM paid_lines
JOIN (SELECT DISTINCT * FROM product_characteristics) USING (product_id)
JOIN characteristic_values USING (characteristic_id)
GROUP BY ALL
