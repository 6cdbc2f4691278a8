-- uses: basket_items
WITH RECURSIVE overall AS (
    SELECT count(DISTINCT order_id) AS baskets FROM order_details
), held(order_id, members) AS (
    SELECT order_id, [product_id] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM held
    JOIN basket_items USING (order_id)
    WHERE product_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT greatest(10, baskets / 10000) FROM overall)
)
SELECT array_to_string(members, ',') AS product_ids,
       len(members)::INTEGER AS bundle_size,
       count(*) AS order_count,
       count(*) / (FROM overall) AS support
FROM held
WHERE len(members) > 1
GROUP BY members
