-- uses: category_closure
SELECT ancestor_id AS category_id,
       row_number() OVER (PARTITION BY ancestor_id ORDER BY units DESC, product_id)::INTEGER AS sales_rank,
       product_id, product_name, units
FROM (SELECT product_id, sum(quantity)::BIGINT AS units FROM order_details GROUP BY ALL)
JOIN products USING (product_id)
JOIN category_closure USING (category_id)
QUALIFY sales_rank <= 10
