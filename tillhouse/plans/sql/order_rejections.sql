-- uses: judged_requests
SELECT request_id, customer_id, reason, fault_line AS line_number,
       if(reason = 'blocked_customer', 'This customer is blocked and can not make an order', concat(
           'An error occurred while registering the order. ',
           CASE reason WHEN 'unknown_customer' THEN 'The customer does not exist'
                       WHEN 'null_line_field' THEN 'A product, quantity or characteristic is missing'
                       WHEN 'unknown_product' THEN 'The product does not exist'
                       ELSE 'The characteristic does not exist' END,
           ' (basket entry ' || fault_line || ')', '.'
       )) AS message
FROM judged_requests
WHERE reason IS NOT NULL
