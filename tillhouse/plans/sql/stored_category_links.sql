SELECT category_id, unnest(list_distinct(characteristic_ids)) AS characteristic_id FROM categories
