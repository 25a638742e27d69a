, dated AS (
    SELECT transaction_store_id, sku_id, valid_from, max(sku_retail_price) AS price FROM price_history GROUP BY ALL
), numbered AS (
    SELECT *, lag(price) OVER (PARTITION BY transaction_store_id, sku_id ORDER BY valid_from) AS old_price FROM dated
), changes AS (
    -- The old price holds since the last entry with another price, the new one until the next.
    SELECT * FROM numbered n
    WHERE price != old_price AND price > 0 AND old_price > 0
      AND valid_from + INTERVAL 28 DAY <= (SELECT analysis_formation FROM analysis_date)
      AND EXISTS (SELECT 1 FROM dated d WHERE d.transaction_store_id = n.transaction_store_id AND d.sku_id = n.sku_id AND d.valid_from <= n.valid_from - INTERVAL 28 DAY)
      AND old_price = (SELECT max_by(d.price, d.valid_from) FROM dated d WHERE d.transaction_store_id = n.transaction_store_id AND d.sku_id = n.sku_id AND d.valid_from <= n.valid_from - INTERVAL 28 DAY)
      AND NOT EXISTS (SELECT 1 FROM dated d WHERE d.transaction_store_id = n.transaction_store_id AND d.sku_id = n.sku_id AND d.price != n.old_price
                      AND d.valid_from > n.valid_from - INTERVAL 28 DAY AND d.valid_from < n.valid_from)
      AND NOT EXISTS (SELECT 1 FROM dated d WHERE d.transaction_store_id = n.transaction_store_id AND d.sku_id = n.sku_id AND d.price != n.price
                      AND d.valid_from > n.valid_from AND d.valid_from < n.valid_from + INTERVAL 28 DAY)
), sold AS (
    SELECT r.transaction_store_id, l.sku_id, r.transaction_datetime AS ts, l.sku_amount FROM receipt_lines l JOIN receipts_kept r USING (transaction_id)
), responses AS (
    SELECT c.sku_id, c.price, c.old_price, sum(s.sku_amount) FILTER (s.ts < c.valid_from) AS units_before, sum(s.sku_amount) FILTER (s.ts >= c.valid_from) AS units_after
    FROM changes c LEFT JOIN sold s ON s.transaction_store_id = c.transaction_store_id AND s.sku_id = c.sku_id
        AND s.ts >= c.valid_from - INTERVAL 28 DAY AND s.ts < c.valid_from + INTERVAL 28 DAY
    GROUP BY c.transaction_store_id, c.sku_id, c.valid_from, c.price, c.old_price
)
SELECT group_id, CASE WHEN price > old_price THEN 'up' ELSE 'down' END AS direction, count(*) AS changes,
       avg(CAST(price AS DOUBLE) / CAST(old_price AS DOUBLE)) AS price_ratio,
       coalesce(sum(units_before), 0) AS units_before, coalesce(sum(units_after), 0) AS units_after
FROM responses LEFT JOIN products USING (sku_id)
GROUP BY group_id, direction
