SELECT product_id,
       coalesce(arg_max(u.product_name, seq), p.product_name) AS product_name,
       coalesce(arg_max(u.shipping_price, seq), p.shipping_price) AS shipping_price,
       coalesce(arg_max(u.selling_price, seq), p.selling_price) AS selling_price,
       category_id,
       count(DISTINCT seq) AS update_count,
       max(seq) AS last_seq
FROM products p
LEFT JOIN product_updates u USING (product_id)
GROUP BY product_id, p.product_name, p.shipping_price, p.selling_price, category_id
