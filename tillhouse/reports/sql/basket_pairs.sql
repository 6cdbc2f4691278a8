-- uses: basket_items
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS order_count
FROM basket_items a
JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
