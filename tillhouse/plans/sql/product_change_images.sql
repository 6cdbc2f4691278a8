-- uses: updated_products
SELECT product_id,
       o.product_name AS old_product_name, n.product_name AS new_product_name,
       o.shipping_price AS old_shipping_price, n.shipping_price AS new_shipping_price,
       o.selling_price AS old_selling_price, n.selling_price AS new_selling_price,
       o.shipping_price <> n.shipping_price OR o.selling_price <> n.selling_price AS price_changed
FROM products o
JOIN updated_products n USING (product_id)
WHERE price_changed OR o.product_name <> n.product_name
