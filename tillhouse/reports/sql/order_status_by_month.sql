SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS order_count,
       count(*) FILTER (status = 'received') AS received,
       count(*) FILTER (status = 'unpaid') AS unpaid,
       count(*) FILTER (status = 'payment approved') AS payment_approved,
       count(*) FILTER (status = 'prepared to ship') AS prepared_to_ship,
       count(*) FILTER (status = 'shipped') AS shipped,
       count(*) FILTER (status NOT IN ('received', 'unpaid', 'payment approved', 'prepared to ship', 'shipped'))
           AS other_status
FROM (SELECT order_date, lower(rtrim(order_status, ' ')) AS status FROM shop_orders)
GROUP BY ALL
