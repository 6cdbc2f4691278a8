-- uses: price_periods
SELECT product_id,
       min(selling_price) FILTER (held > 0) AS lowest_price,
       max(selling_price) FILTER (held > 0) AS highest_price,
       sum(selling_price::DOUBLE * held) FILTER (held > 0) / (30 * 86400e6) AS mean_price,
       count(*) FILTER (valid_to >= TIMESTAMP '2022-12-02' AND valid_to < TIMESTAMP '2023-01-01') AS change_count
FROM (
    SELECT *, epoch_us(least(valid_to, TIMESTAMP '2023-01-01'))
              - epoch_us(greatest(valid_from, TIMESTAMP '2022-12-02')) AS held
    FROM price_periods
)
GROUP BY ALL
