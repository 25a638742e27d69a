SELECT * FROM customer_lines
