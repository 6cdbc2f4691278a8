SELECT *, lag(selling_price) OVER (PARTITION BY product_id ORDER BY price_date, seq) AS previous_selling_price
FROM price_history
WHERE price_date >= TIMESTAMP '2022-12-02'
