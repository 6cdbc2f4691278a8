-- uses: stored_category_links, save_orders, accepted_entries, link_product_characteristics, replay_price_history
SELECT table_name, stored::BIGINT AS rows_before, (stored + added)::BIGINT AS rows_after
FROM (VALUES
    ('customers', (SELECT count(*) FROM customers), 0),
    ('addresses', 0, (SELECT count(DISTINCT address_id) FROM address_changes)),
    ('categories', (SELECT count(*) FROM categories), 0),
    ('characteristic_values', (SELECT count(*) FROM characteristic_values), 0),
    ('category_characteristics', (SELECT count(*) FROM stored_category_links), 0),
    ('products', (SELECT count(*) FROM products), 0),
    ('product_characteristics', (SELECT count(*) FROM product_characteristics),
        (SELECT count(*) FROM link_product_characteristics)),
    ('shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(order_id) FROM save_orders)),
    ('order_details', (SELECT count(*) FROM order_details), (SELECT count(*) FROM accepted_entries)),
    ('price_history', (SELECT count(*) FROM price_history), (SELECT count(*) FROM replay_price_history))
) sizes(table_name, stored, added)
