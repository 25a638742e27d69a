SELECT p.customer_id, p.group_id,
       CAST(sum(w.sku_summ_paid) AS DOUBLE) / nullif(CAST(sum(w.sku_summ) AS DOUBLE), 0) AS group_average_discount
FROM pair_period p
LEFT JOIN win w ON w.customer_id = p.customer_id AND w.group_id = p.group_id AND w.sku_discount > 0
GROUP BY p.customer_id, p.group_id
