-- uses: accepted_entries
SELECT product_id, characteristic_id,
       first(request_id ORDER BY seq, request_id) AS first_request_id,
       count(DISTINCT request_id) AS request_count
FROM accepted_entries
ANTI JOIN product_characteristics USING (product_id, characteristic_id)
GROUP BY ALL
