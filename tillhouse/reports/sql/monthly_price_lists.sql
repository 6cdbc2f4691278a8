-- uses: price_periods
SELECT product_id, midnight::DATE AS month_start, shipping_price, selling_price
FROM price_periods
JOIN generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) months(midnight)
    ON midnight >= coalesce(valid_from, '-infinity') AND midnight < coalesce(valid_to, 'infinity')
