SELECT product_id, product_name, shipping_price, new_price AS selling_price, category_id,
       nullif(old_price, new_price) AS logged_selling_price
FROM (
    SELECT *, selling_price AS old_price,
           if(category_id = 1, round(selling_price * 0.90, 2), selling_price)::DECIMAL(10, 2) AS new_price
    FROM products
)
