WITH c_personal_info AS (SELECT *, coalesce(customer_id IS NULL OR customer_name IS NULL OR customer_surname IS NULL OR customer_primary_email IS NULL OR customer_primary_phone IS NULL OR (customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[А-Я][а-яё]+|[A-Z][a-z]+')) OR (customer_surname IS NOT NULL AND NOT regexp_full_match(customer_surname, '[А-Я][а-яё]+|[A-Z][a-z]+')) OR (customer_primary_email IS NOT NULL AND NOT regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)*[A-Za-z]{2,}')) OR (customer_primary_phone IS NOT NULL AND NOT regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')) OR customer_id IN (SELECT customer_id FROM personal_info GROUP BY customer_id HAVING count(DISTINCT (customer_id, customer_name, customer_surname, customer_primary_email, customer_primary_phone)) > 1), FALSE) AS bad FROM personal_info),
c_cards AS (SELECT *, coalesce(customer_card_id IS NULL OR customer_card_id IN (SELECT customer_card_id FROM cards GROUP BY customer_card_id HAVING count(DISTINCT (customer_card_id, customer_id)) > 1) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM personal_info WHERE customer_id IS NOT NULL)), FALSE) AS bad FROM cards),
c_sku_groups AS (SELECT *, coalesce(group_id IS NULL OR group_name IS NULL OR group_id IN (SELECT group_id FROM sku_groups GROUP BY group_id HAVING count(DISTINCT (group_id, group_name)) > 1), FALSE) AS bad FROM sku_groups),
c_products AS (SELECT *, coalesce(sku_id IS NULL OR sku_name IS NULL OR sku_id IN (SELECT sku_id FROM products GROUP BY sku_id HAVING count(DISTINCT (sku_id, sku_name, group_id)) > 1) OR (group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM sku_groups WHERE group_id IS NOT NULL)), FALSE) AS bad FROM products),
c_store_prices AS (SELECT *, coalesce(transaction_store_id IS NULL OR sku_id IS NULL OR sku_purchase_price IS NULL OR sku_retail_price IS NULL OR sku_purchase_price < 0 OR sku_retail_price < 0 OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL)), FALSE) AS bad FROM store_prices),
c_receipts AS (SELECT *, coalesce(transaction_id IS NULL OR transaction_summ IS NULL OR transaction_datetime IS NULL OR transaction_store_id IS NULL OR transaction_id IN (SELECT transaction_id FROM receipts GROUP BY transaction_id HAVING count(DISTINCT (transaction_id, customer_card_id, transaction_summ, transaction_datetime, transaction_store_id)) > 1) OR (customer_card_id IS NOT NULL AND customer_card_id NOT IN (SELECT customer_card_id FROM cards WHERE customer_card_id IS NOT NULL)), FALSE) AS bad FROM receipts),
c_receipt_lines AS (SELECT *, coalesce(transaction_id IS NULL OR sku_id IS NULL OR sku_amount IS NULL OR sku_summ IS NULL OR sku_summ_paid IS NULL OR sku_discount IS NULL OR (transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM receipts WHERE transaction_id IS NOT NULL)) OR (sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL)), FALSE) AS bad FROM receipt_lines),
c_analysis_date AS (SELECT *, coalesce(analysis_formation IS NULL, FALSE) AS bad FROM analysis_date)
SELECT 'personal_info' AS table_name, (SELECT count(*) FROM c_personal_info) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, customer_surname, customer_primary_email, customer_primary_phone FROM c_personal_info WHERE NOT bad)) AS rows_kept, (SELECT count(*) FROM c_personal_info WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'cards' AS table_name, (SELECT count(*) FROM c_cards) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT customer_card_id, customer_id FROM c_cards WHERE NOT bad)) AS rows_kept, (SELECT count(*) FROM c_cards WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'sku_groups' AS table_name, (SELECT count(*) FROM c_sku_groups) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT group_id, group_name FROM c_sku_groups WHERE NOT bad)) AS rows_kept, (SELECT count(*) FROM c_sku_groups WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM c_products) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT sku_id, sku_name, group_id FROM c_products WHERE NOT bad)) AS rows_kept, (SELECT count(*) FROM c_products WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'store_prices' AS table_name, (SELECT count(*) FROM c_store_prices) AS rows_read, (SELECT count(*) FROM c_store_prices WHERE NOT bad) AS rows_kept, (SELECT count(*) FROM c_store_prices WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'receipts' AS table_name, (SELECT count(*) FROM c_receipts) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT transaction_id, customer_card_id, transaction_summ, transaction_datetime, transaction_store_id FROM c_receipts WHERE NOT bad)) AS rows_kept, (SELECT count(*) FROM c_receipts WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'receipt_lines' AS table_name, (SELECT count(*) FROM c_receipt_lines) AS rows_read, (SELECT count(*) FROM c_receipt_lines WHERE NOT bad) AS rows_kept, (SELECT count(*) FROM c_receipt_lines WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'analysis_date' AS table_name, (SELECT count(*) FROM c_analysis_date) AS rows_read, (SELECT count(*) FROM c_analysis_date WHERE NOT bad) AS rows_kept, (SELECT count(*) FROM c_analysis_date WHERE bad) AS rows_quarantined
