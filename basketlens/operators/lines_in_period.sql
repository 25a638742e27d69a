SELECT * FROM sales_lines
WHERE transaction_datetime BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2030-01-01 00:00:00'
