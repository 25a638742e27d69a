SELECT customer_id, group_id, transaction_id, ts AS transaction_datetime, min_rate AS min_discount_rate
FROM pair_txn
