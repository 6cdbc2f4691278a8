-- uses: category_closure
SELECT ancestor_id AS category_id,
       lower(rtrim(characteristic_type, ' ')) AS facet_type,
       lower(rtrim(characteristic_name, ' ')) AS facet_name,
       count(DISTINCT product_id) AS product_count,
       min(selling_price) AS min_price,
       max(selling_price) AS max_price
FROM category_closure
JOIN products USING (category_id)
JOIN product_characteristics USING (product_id)
JOIN characteristic_values USING (characteristic_id)
GROUP BY ALL
