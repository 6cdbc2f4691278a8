-- uses: basket_pairs
SELECT p.product_id, p.product_name, other_product_id, other.product_name AS other_product_name, order_count
FROM basket_pairs
JOIN products p USING (product_id)
JOIN products other ON other.product_id = other_product_id
