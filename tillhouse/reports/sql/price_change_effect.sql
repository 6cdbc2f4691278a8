-- uses: sold_lines
WITH changes AS (
    SELECT seq, product_id, price_date, h.selling_price AS old_price,
           coalesce(lead(h.selling_price) OVER (PARTITION BY product_id ORDER BY price_date, seq), p.selling_price)
               AS new_price
    FROM price_history h
    JOIN products p USING (product_id)
    QUALIFY old_price <> new_price
)
SELECT c.*,
       coalesce(sum(quantity) FILTER (order_date < price_date), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_date >= price_date), 0)::BIGINT AS units_after
FROM changes c
LEFT JOIN sold_lines l
    ON l.product_id = c.product_id
    AND order_date >= price_date - INTERVAL 7 DAYS AND order_date < price_date + INTERVAL 7 DAYS
GROUP BY ALL
