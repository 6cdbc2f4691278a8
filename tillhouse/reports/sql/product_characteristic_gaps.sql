-- uses: handed_down_characteristics
SELECT product_id, characteristic_id, source_category_id
FROM products
JOIN handed_down_characteristics USING (category_id)
ANTI JOIN product_characteristics USING (product_id, characteristic_id)
