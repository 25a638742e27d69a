WITH stores AS (SELECT DISTINCT transaction_id, transaction_store_id FROM receipts)
SELECT s.transaction_store_id, l.sku_id, count(*) AS line_count, CAST(sum(l.sku_summ) AS DECIMAL(30,10)) AS summ
FROM receipt_lines l JOIN stores s USING (transaction_id)
WHERE NOT EXISTS (SELECT 1 FROM store_prices p WHERE p.transaction_store_id = s.transaction_store_id AND p.sku_id = l.sku_id)
GROUP BY s.transaction_store_id, l.sku_id
