WITH items AS (
    SELECT DISTINCT transaction_id, sku_id FROM receipt_lines
), support AS (
    SELECT sku_id, count(*) AS baskets FROM items GROUP BY sku_id
)
SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS baskets_both, count(*) / any_value(s.baskets) AS confidence,
       count(*) / any_value(s.baskets) / (any_value(o.baskets) / (SELECT count(DISTINCT transaction_id) FROM receipt_lines)) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.sku_id <> b.sku_id
JOIN support s ON s.sku_id = a.sku_id JOIN support o ON o.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 5
