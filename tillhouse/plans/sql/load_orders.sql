-- uses: checked_imports
WITH sent AS (
    SELECT seq, lower(fields['order_id']) AS order_id, fields['customer_id']::BIGINT AS customer_id,
           fields['order_date']::TIMESTAMP AS order_date, fields['order_status'] AS order_status,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN lower(rtrim(order_status, ' '))
                    NOT IN ('received', 'unpaid', 'payment approved', 'prepared to ship', 'shipped')
                    THEN 'bad_status'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan' END AS refusal
    FROM checked_imports
    WHERE target_table = 'shop_orders'
), loaded AS (
    FROM sent
    WHERE refusal IS NULL AND order_id NOT IN (SELECT lower(order_id) FROM shop_orders)
    QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
)
SELECT seq, coalesce(sent.refusal, if(loaded.seq IS NULL, 'duplicate', NULL)) AS reason,
       loaded.* EXCLUDE (seq, refusal)
FROM sent
LEFT JOIN loaded USING (seq)
