WITH deliveries(feed, event, seq, sent) AS (
    SELECT 'address_changes', seq, seq, changed_at FROM address_changes
    UNION ALL SELECT 'product_updates', seq, seq, changed_at FROM product_updates
    UNION ALL SELECT 'order_requests', request_id, seq, requested_at FROM order_requests
    UNION ALL SELECT 'import_rows', seq, seq, sent_at FROM import_rows
), delays AS (
    SELECT *, greatest(epoch_us(max(sent) OVER lower_seqs) - epoch_us(sent), 0) AS delay
    FROM deliveries
    WINDOW lower_seqs AS (PARTITION BY feed ORDER BY seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT feed, sent::DATE AS event_day,
       count(*) AS row_count,
       count(DISTINCT event) AS event_count,
       count(DISTINCT event) FILTER (delay > 0) AS late_count,
       max(delay) // 1000000 AS max_delay_seconds
FROM delays
GROUP BY ALL
