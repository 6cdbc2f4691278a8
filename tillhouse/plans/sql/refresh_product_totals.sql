-- uses: accepted_entries
SELECT product_id,
       count(*) AS line_count,
       sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (request_id IS NOT NULL), 0)::BIGINT AS new_units
FROM (FROM order_details SEMI JOIN products USING (product_id) UNION ALL BY NAME FROM accepted_entries)
GROUP BY ALL
