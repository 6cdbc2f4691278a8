-- uses: judged_requests
SELECT request_id, customer_id, reason, fault_line AS line_number FROM judged_requests
