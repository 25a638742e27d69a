-- replace: SELECT s.* FROM sales_lines s, fin WHERE s.transaction_datetime <= fin.fin => SELECT s.* FROM sales_lines s WHERE s.transaction_datetime BETWEEN TIMESTAMP '1980-01-01 00:00:00' AND TIMESTAMP '2050-01-01 00:00:00'
SELECT customer_id, group_id, first_ts AS first_group_purchase_date, last_ts AS last_group_purchase_date,
       n AS group_purchase, CAST(freq AS DOUBLE) AS group_frequency, min_rate AS group_minimum_discount
FROM pair_period
