WITH figures AS (
    SELECT 'customers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customers
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM (SELECT * EXCLUDE (characteristic_ids) FROM categories)
    UNION ALL BY NAME
    SELECT 'characteristic_values' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM characteristic_values
    UNION ALL BY NAME
    SELECT 'products' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products
    UNION ALL BY NAME
    SELECT 'product_characteristics' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM product_characteristics
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_details' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM order_details
    UNION ALL BY NAME
    SELECT 'price_history' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM price_history
)
SELECT table_name, column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
