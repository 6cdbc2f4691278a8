-- uses: category_closure
WITH walked AS (
    SELECT w.category_id,
           CASE WHEN bool_or(a.parent_id IS NULL) THEN 'rooted'
                WHEN bool_or(a.parent_id NOT IN (SELECT category_id FROM categories)) THEN 'dangling'
                WHEN bool_or(a.parent_id = w.category_id) THEN 'in_cycle'
                ELSE 'under_cycle' END AS tree_state,
           arg_max(ancestor_id, depth) AS top_id,
           max(depth) AS steps,
           string_agg(a.category_name, ' > ' ORDER BY depth DESC) AS trail
    FROM category_closure w
    JOIN categories a ON a.category_id = w.ancestor_id
    GROUP BY w.category_id
)
SELECT category_id, tree_state,
       if(tree_state = 'rooted', top_id, NULL) AS root_id,
       if(tree_state = 'rooted', steps, NULL) AS depth,
       if(tree_state = 'rooted', trail, NULL) AS breadcrumb,
       NOT EXISTS (FROM categories c WHERE c.parent_id = walked.category_id) AS is_leaf
FROM walked
