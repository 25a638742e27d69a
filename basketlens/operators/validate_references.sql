SELECT 'cards' AS table_name, 'customer_id' AS column_name, customer_id AS missing_value, count(*) AS row_count
FROM cards WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM personal_info WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'products', 'group_id', group_id, count(*)
FROM products WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM sku_groups WHERE group_id IS NOT NULL)
GROUP BY group_id
UNION ALL
SELECT 'store_prices', 'sku_id', sku_id, count(*)
FROM store_prices WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL)
GROUP BY sku_id
UNION ALL
SELECT 'receipts', 'customer_card_id', customer_card_id, count(*)
FROM receipts WHERE customer_card_id IS NOT NULL
  AND customer_card_id NOT IN (SELECT customer_card_id FROM cards WHERE customer_card_id IS NOT NULL)
GROUP BY customer_card_id
UNION ALL
SELECT 'receipt_lines', 'transaction_id', transaction_id, count(*)
FROM receipt_lines WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM receipts WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
UNION ALL
SELECT 'receipt_lines', 'sku_id', sku_id, count(*)
FROM receipt_lines WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL)
GROUP BY sku_id
