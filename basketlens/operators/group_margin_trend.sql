, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, group_id ORDER BY ts DESC, transaction_id DESC) <= 10 AS recent
    FROM pair_txn
), sums AS (
    SELECT n.customer_id, n.group_id,
           count(DISTINCT n.transaction_id) FILTER (WHERE recent) AS recent_purchases,
           CAST(sum(w.sku_summ_paid - w.sku_cost) FILTER (WHERE recent) AS DECIMAL(38,23)) AS recent_margin,
           count(DISTINCT n.transaction_id) FILTER (WHERE NOT recent) AS earlier_purchases,
           CAST(sum(w.sku_summ_paid - w.sku_cost) FILTER (WHERE NOT recent) AS DECIMAL(38,23)) AS earlier_margin
    FROM numbered n JOIN win w USING (customer_id, group_id, transaction_id)
    GROUP BY n.customer_id, n.group_id
)
SELECT *, CAST(recent_margin AS DOUBLE) / recent_purchases - CAST(earlier_margin AS DOUBLE) / nullif(earlier_purchases, 0) AS margin_change
FROM sums
