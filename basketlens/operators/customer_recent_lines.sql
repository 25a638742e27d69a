SELECT * FROM sales_lines WHERE customer_id = (SELECT min(customer_id) FROM sales_lines) AND transaction_id IN (SELECT transaction_id FROM (SELECT DISTINCT transaction_id, transaction_datetime FROM sales_lines WHERE customer_id = (SELECT min(customer_id) FROM sales_lines)) ORDER BY transaction_datetime DESC, transaction_id DESC LIMIT 5)
