-- uses: import_events
WITH declared(target_table, column_name, form, max_length, presence) AS (VALUES
    ('customers', 'created_at', 'time', NULL, 'optional'),
    ('customers', 'first_name', 'text', 55, 'required'),
    ('customers', 'last_name', 'text', 55, 'required'),
    ('customers', 'email', 'text', 255, 'required'),
    ('customers', 'password_text', 'text', 255, 'optional'),
    ('customers', 'is_blocked', 'flag', NULL, 'optional'),
    ('addresses', 'customer_id', 'id', NULL, 'required'),
    ('addresses', 'address_line1', 'text', 255, 'required'),
    ('addresses', 'address_line2', 'text', 255, 'optional'),
    ('addresses', 'city', 'text', 255, 'required'),
    ('addresses', 'country', 'text', 255, 'required'),
    ('addresses', 'zipcode', 'text', 255, 'required'),
    ('addresses', 'is_primary', 'flag', NULL, 'optional'),
    ('categories', 'category_id', 'id', NULL, 'required'),
    ('categories', 'category_name', 'text', 255, 'required'),
    ('categories', 'parent_id', 'id', NULL, 'optional'),
    ('characteristic_values', 'characteristic_type', 'text', 255, 'required'),
    ('characteristic_values', 'characteristic_name', 'text', 255, 'required'),
    ('category_characteristics', 'category_id', 'id', NULL, 'required'),
    ('category_characteristics', 'characteristic_id', 'id', NULL, 'required'),
    ('products', 'product_name', 'text', 50, 'required'),
    ('products', 'shipping_price', 'money', NULL, 'required'),
    ('products', 'selling_price', 'money', NULL, 'required'),
    ('products', 'category_id', 'id', NULL, 'required'),
    ('product_characteristics', 'product_id', 'id', NULL, 'required'),
    ('product_characteristics', 'characteristic_id', 'id', NULL, 'required'),
    ('shop_orders', 'order_id', 'uuid', NULL, 'required'),
    ('shop_orders', 'customer_id', 'id', NULL, 'required'),
    ('shop_orders', 'order_date', 'time', NULL, 'defaulted'),
    ('shop_orders', 'order_status', 'text', 30, 'required'),
    ('order_details', 'order_id', 'uuid', NULL, 'required'),
    ('order_details', 'product_id', 'id', NULL, 'required'),
    ('order_details', 'quantity', 'int', NULL, 'required'),
    ('price_history', 'product_id', 'id', NULL, 'required'),
    ('price_history', 'price_date', 'time', NULL, 'required'),
    ('price_history', 'shipping_price', 'money', NULL, 'required'),
    ('price_history', 'selling_price', 'money', NULL, 'required')
), sent AS (
    SELECT *, json_exists(object, '$.' || column_name) AS present,
           json_extract_string(object, '$.' || column_name) AS sent_text
    FROM import_events
    JOIN declared USING (target_table)
    WHERE object IS NOT NULL
)
SELECT seq, target_table, column_name,
       CASE WHEN present THEN sent_text WHEN form = 'time' THEN sent_at::VARCHAR WHEN form = 'flag' THEN '0' END
           AS value,
       CASE WHEN NOT present THEN if(presence = 'required', 'omitted', NULL)
            WHEN sent_text IS NULL THEN if(presence = 'optional', NULL, 'null')
            WHEN form = 'text' THEN if(length(rtrim(sent_text, ' ')) > max_length, 'too_long', NULL)
            WHEN NOT CASE form
                WHEN 'money' THEN regexp_full_match(sent_text, '-?\d+(\.\d+)?')
                WHEN 'flag' THEN sent_text IN ('0', '1')
                WHEN 'uuid' THEN regexp_full_match(sent_text, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                WHEN 'time' THEN coalesce(year(try_cast(sent_text AS TIMESTAMP)) > 0, false) AND regexp_full_match(
                    sent_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                ELSE regexp_full_match(sent_text, '-?\d+') END THEN 'bad_form'
            WHEN form = 'id' AND try_cast(sent_text AS BIGINT) IS NULL THEN 'out_of_range'
            WHEN form = 'int' AND try_cast(sent_text AS INTEGER) IS NULL THEN 'out_of_range'
            WHEN form = 'money' AND coalesce(abs(try_cast(sent_text AS DECIMAL(38, 2))) > 99999999.99, true)
                THEN 'out_of_range' END AS kind
FROM sent
