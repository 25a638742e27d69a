-- as of: SELECT least(analysis_formation, (SELECT max(transaction_datetime) FROM receipts)) AS fin FROM analysis_date
SELECT customer_id, required_check_measure, group_name, CAST(offer_discount_depth AS DECIMAL(10,4)) AS offer_discount_depth FROM avg_check_offers
