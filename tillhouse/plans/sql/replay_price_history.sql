SELECT seq, product_id, changed_at AS price_date, old_shipping AS shipping_price, old_selling AS selling_price
FROM (
    SELECT seq, product_id, changed_at, u.shipping_price AS new_shipping, u.selling_price AS new_selling,
           coalesce(lag(u.shipping_price IGNORE NULLS) OVER in_order, p.shipping_price) AS old_shipping,
           coalesce(lag(u.selling_price IGNORE NULLS) OVER in_order, p.selling_price) AS old_selling
    FROM (SELECT DISTINCT * FROM product_updates) u
    JOIN products p USING (product_id)
    WINDOW in_order AS (PARTITION BY product_id ORDER BY seq)
)
WHERE new_shipping <> old_shipping OR new_selling <> old_selling
