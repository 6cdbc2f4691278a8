-- uses: basket_items, basket_pairs
WITH reach AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL)
SELECT own.product_id,
       row_number() OVER (PARTITION BY own.product_id ORDER BY order_count DESC, other_product_id)::INTEGER
           AS companion_rank,
       other_product_id, order_count,
       order_count / own.baskets AS confidence,
       order_count / own.baskets * (SELECT count(DISTINCT order_id) FROM order_details) / other.baskets AS lift
FROM basket_pairs
JOIN reach own USING (product_id)
JOIN reach other ON other.product_id = other_product_id
QUALIFY companion_rank <= 5
