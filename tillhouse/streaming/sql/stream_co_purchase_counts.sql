-- uses: accepted_entries
SELECT a.product_id, b.product_id AS other_product_id,
       count(DISTINCT request_id) AS order_count, max(a.requested_at) AS last_requested_at
FROM accepted_entries a
JOIN accepted_entries b USING (request_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
