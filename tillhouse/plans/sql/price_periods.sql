SELECT product_id,
       row_number() OVER in_time AS price_version,
       lag(price_date) OVER in_time AS valid_from,
       price_date AS valid_to,
       shipping_price, selling_price
FROM (FROM price_history SEMI JOIN products USING (product_id) UNION ALL BY NAME FROM products)
WINDOW in_time AS (PARTITION BY product_id ORDER BY price_date NULLS LAST, seq)
