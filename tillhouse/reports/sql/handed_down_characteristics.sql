-- uses: category_closure
SELECT category_id, characteristic_id, arg_min(ancestor_id, depth) AS source_category_id, min(depth) AS depth
FROM category_closure
JOIN (SELECT category_id AS ancestor_id, unnest(characteristic_ids) AS characteristic_id FROM categories)
    USING (ancestor_id)
WHERE characteristic_id IS NOT NULL
GROUP BY category_id, characteristic_id
