WITH RECURSIVE walk(category_id, ancestor_id, above, seen) AS (
    SELECT category_id, category_id, parent_id, [category_id] FROM categories
    UNION ALL
    SELECT walk.category_id, c.category_id, c.parent_id, list_append(seen, c.category_id)
    FROM walk
    JOIN categories c ON c.category_id = above
    WHERE NOT list_contains(seen, c.category_id)
)
SELECT ancestor_id, category_id, (len(seen) - 1)::INTEGER AS depth FROM walk
