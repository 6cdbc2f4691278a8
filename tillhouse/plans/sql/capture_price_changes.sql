-- uses: product_change_images
SELECT (SELECT coalesce(max(seq), 0) FROM price_history) + row_number() OVER (ORDER BY product_id) AS seq,
       product_id,
       TIMESTAMP '2023-01-01' AS price_date,
       old_shipping_price AS shipping_price,
       old_selling_price AS selling_price
FROM product_change_images
WHERE price_changed
