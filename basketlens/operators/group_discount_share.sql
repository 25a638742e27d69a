SELECT customer_id, group_id, count(*) FILTER (WHERE discounted) / count(*) AS group_discount_share
FROM pair_txn GROUP BY customer_id, group_id
