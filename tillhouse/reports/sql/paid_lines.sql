-- uses: sold_lines
SELECT * FROM sold_lines WHERE lower(rtrim(order_status, ' ')) = 'payment approved'
