SELECT p.customer_id, p.group_id,
       CAST(sum(w.sku_summ_paid) - sum(w.sku_cost) AS DECIMAL(38,23)) AS group_margin
FROM pair_period p, fin
LEFT JOIN win w ON w.customer_id = p.customer_id AND w.group_id = p.group_id
                AND w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY
GROUP BY p.customer_id, p.group_id
