-- as of: SELECT least(analysis_formation, (SELECT max(transaction_datetime) FROM receipts)) AS fin FROM analysis_date
-- replace: SELECT s.* FROM sales_lines s, fin WHERE s.transaction_datetime <= fin.fin => SELECT s.* FROM sales_lines s JOIN (SELECT customer_id, transaction_id FROM (SELECT customer_id, transaction_id, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS pos FROM (SELECT DISTINCT customer_id, transaction_id, transaction_datetime FROM sales_lines)) WHERE pos <= 100) k USING (customer_id, transaction_id)
-- replace: w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY => w.transaction_datetime >= (SELECT greatest(TIMESTAMP '2010-01-01', min(transaction_datetime)) FROM receipts)
SELECT customer_id, required_check_measure, group_name, CAST(offer_discount_depth AS DECIMAL(10,4)) AS offer_discount_depth FROM avg_check_offers
