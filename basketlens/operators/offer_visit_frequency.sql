-- as of: SELECT least(analysis_formation, (SELECT max(transaction_datetime) FROM receipts)) AS fin FROM analysis_date
SELECT o.customer_id, TIMESTAMP '2024-07-01 00:00:00' AS start_date, TIMESTAMP '2024-07-31 00:00:00' AS end_date,
       v.required_transactions_count, o.group_name, CAST(o.offer_discount_depth AS DECIMAL(10,4)) AS offer_discount_depth
FROM avg_check_offers o JOIN visit_target v USING (customer_id)
