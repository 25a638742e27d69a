SELECT t.customer_id, t.group_id, t.transaction_id, p.first_ts AS first_group_purchase_date,
       p.last_ts AS last_group_purchase_date, p.n AS group_purchase, CAST(p.freq AS DOUBLE) AS group_frequency,
       t.min_rate AS group_minimum_discount
FROM pair_txn t JOIN pair_period p USING (customer_id, group_id)
