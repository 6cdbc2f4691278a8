SELECT *,
       date_trunc('month', order_date)::DATE AS month_start,
       quantity * selling_price::DECIMAL(38, 2) AS line_revenue,
       quantity * (selling_price - shipping_price)::DECIMAL(38, 2) AS line_profit
FROM order_details
JOIN shop_orders USING (order_id)
JOIN products USING (product_id)
