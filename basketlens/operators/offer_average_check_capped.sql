-- as of: SELECT least(analysis_formation, (SELECT max(transaction_datetime) FROM receipts)) AS fin FROM analysis_date
-- replace: w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY => w.transaction_id IN (SELECT transaction_id FROM (SELECT DISTINCT transaction_id, transaction_datetime FROM win) ORDER BY transaction_datetime DESC, transaction_id DESC LIMIT 100)
SELECT customer_id, required_check_measure, group_name, CAST(offer_discount_depth AS DECIMAL(10,4)) AS offer_discount_depth FROM avg_check_offers
