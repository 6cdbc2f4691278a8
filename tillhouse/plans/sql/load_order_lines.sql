-- uses: checked_imports, load_orders
WITH sent AS (
    SELECT seq, lower(fields['order_id']) AS order_id, fields['product_id']::BIGINT AS product_id,
           fields['quantity']::INTEGER AS quantity,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN order_id NOT IN (SELECT lower(order_id) FROM shop_orders
                                      UNION SELECT order_id FROM load_orders h WHERE h.reason IS NULL)
                    THEN 'unknown_order'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
    FROM checked_imports
    WHERE target_table = 'order_details'
)
SELECT seq, sent.reason, loaded.order_id, loaded.product_id, loaded.quantity
FROM sent
LEFT JOIN (FROM sent WHERE reason IS NULL) loaded USING (seq)
