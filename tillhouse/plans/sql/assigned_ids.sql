-- uses: load_customers, load_addresses, load_characteristic_values, load_products
SELECT seq, 'customers' AS target_table, customer_id AS assigned_id FROM load_customers WHERE reason IS NULL
UNION ALL SELECT seq, 'addresses', address_id FROM load_addresses WHERE reason IS NULL
UNION ALL SELECT seq, 'products', product_id FROM load_products WHERE reason IS NULL
UNION ALL
SELECT seq, 'characteristic_values', characteristic_id FROM load_characteristic_values WHERE reason IS NULL
