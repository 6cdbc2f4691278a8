-- uses: paid_lines, price_periods
SELECT month_start,
       count(*) AS line_count,
       sum(quantity * (p.selling_price - p.shipping_price)::DECIMAL(38, 2)) AS profit_then,
       sum(line_profit) AS profit_now,
       count(*) FILTER (p.selling_price < p.shipping_price) AS below_cost_lines
FROM paid_lines
JOIN price_periods p USING (product_id)
WHERE order_date >= coalesce(valid_from, '-infinity') AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
