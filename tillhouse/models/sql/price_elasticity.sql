-- uses: price_periods, sold_lines
WITH kept AS (
    SELECT p.product_id, category_id, p.selling_price,
           sum(quantity) / ((epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6) AS daily_units
    FROM price_periods p
    JOIN sold_lines l ON l.product_id = p.product_id AND order_date >= valid_from AND order_date < valid_to
    WHERE p.selling_price > 0 AND valid_to >= valid_from + INTERVAL 7 DAYS
    GROUP BY p.product_id, category_id, p.selling_price, valid_from, valid_to
    HAVING sum(quantity) > 0
), centred AS (
    SELECT product_id, category_id,
           ln(selling_price) - avg(ln(selling_price)) OVER own AS x,
           ln(daily_units) - avg(ln(daily_units)) OVER own AS y
    FROM kept
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT selling_price) OVER own > 1
)
SELECT category_id, count(DISTINCT product_id) AS product_count, count(*) AS period_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY ALL
