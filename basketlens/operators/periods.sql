SELECT customer_id, group_id, first_ts AS first_group_purchase_date, last_ts AS last_group_purchase_date,
       n AS group_purchase, CAST(freq AS DOUBLE) AS group_frequency, min_rate AS group_minimum_discount
FROM pair_period
