-- replace: SELECT s.* FROM sales_lines s, fin WHERE s.transaction_datetime <= fin.fin => SELECT s.* FROM sales_lines s JOIN (SELECT customer_id, transaction_id FROM (SELECT customer_id, transaction_id, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS pos FROM (SELECT DISTINCT customer_id, transaction_id, transaction_datetime FROM sales_lines)) WHERE pos <= 10) k USING (customer_id, transaction_id)
-- replace: w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY => TRUE
SELECT * FROM grp
