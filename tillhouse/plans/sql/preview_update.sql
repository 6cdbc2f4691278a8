SELECT * REPLACE (greatest(selling_price, shipping_price) AS selling_price) FROM products
