SELECT p.customer_id, p.group_id,
       min(CAST((CAST(w.sku_discount * 10000000000 AS HUGEINT) * 2000000000000000000 + CAST(w.sku_summ * 10000000000 AS HUGEINT)) // nullif(2 * CAST(w.sku_summ * 10000000000 AS HUGEINT), 0) AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(18,18))) AS group_minimum_discount
FROM pair_period p
LEFT JOIN win w ON w.customer_id = p.customer_id AND w.group_id = p.group_id
                AND w.sku_discount > 0 AND w.sku_summ <> 0
GROUP BY p.customer_id, p.group_id
