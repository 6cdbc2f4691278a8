-- uses: basket_items, basket_pairs
WITH RECURSIVE reach AS (
    SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL
), links AS (
    SELECT own.product_id, other_product_id
    FROM basket_pairs
    JOIN reach own USING (product_id)
    JOIN reach other ON other.product_id = other_product_id
    WHERE order_count >= 3 AND order_count * 20 >= own.baskets AND order_count * 20 >= other.baskets
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT other_product_id, origin FROM reached JOIN links USING (product_id) WHERE other_product_id > origin
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS link_count FROM links GROUP BY ALL) USING (product_id)
