-- uses: import_events, load_customers, load_addresses, load_categories, load_characteristic_values
-- uses: load_products, load_price_history, load_characteristic_links, load_orders, load_order_lines
SELECT target_table, coalesce(reason, 'loaded') AS outcome, count(*) AS row_count
FROM import_events
JOIN (
    SELECT seq, 'unknown_target' AS reason FROM import_events WHERE target_table = 'other'
    UNION ALL SELECT seq, reason FROM load_customers
    UNION ALL SELECT seq, reason FROM load_addresses
    UNION ALL SELECT seq, reason FROM load_categories
    UNION ALL SELECT seq, reason FROM load_characteristic_values
    UNION ALL SELECT seq, reason FROM load_products
    UNION ALL SELECT seq, reason FROM load_price_history
    UNION ALL SELECT seq, reason FROM load_characteristic_links
    UNION ALL SELECT seq, reason FROM load_orders
    UNION ALL SELECT seq, reason FROM load_order_lines
) USING (seq)
GROUP BY ALL
