WITH validate_names AS (
SELECT DISTINCT 'personal_info' AS table_name, c.column_name, 'valid_name' AS rule,
       CAST(p.customer_id AS VARCHAR) AS row_key, c.bad_value
FROM personal_info p,
     LATERAL (VALUES ('customer_name', p.customer_name), ('customer_surname', p.customer_surname)) c(column_name, bad_value)
WHERE c.bad_value IS NOT NULL AND NOT regexp_full_match(c.bad_value, '[А-Я][а-яё]+|[A-Z][a-z]+')
),
validate_emails AS (
SELECT DISTINCT 'personal_info' AS table_name, 'customer_primary_email' AS column_name, 'valid_email' AS rule,
       CAST(customer_id AS VARCHAR) AS row_key, customer_primary_email AS bad_value
FROM personal_info
WHERE customer_primary_email IS NOT NULL
  AND NOT regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)*[A-Za-z]{2,}')
),
validate_phones AS (
SELECT DISTINCT 'personal_info' AS table_name, 'customer_primary_phone' AS column_name, 'valid_phone' AS rule,
       CAST(customer_id AS VARCHAR) AS row_key, customer_primary_phone AS bad_value
FROM personal_info
WHERE customer_primary_phone IS NOT NULL AND NOT regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')
),
validate_values AS (
WITH v AS (
    SELECT 'personal_info' AS table_name, c AS column_name, 'not_null' AS rule, CAST(customer_id AS VARCHAR) AS row_key, NULL AS bad_value
    FROM personal_info, (VALUES ('customer_id'), ('customer_name'), ('customer_surname'), ('customer_primary_email'), ('customer_primary_phone')) t(c)
    WHERE (c = 'customer_id' AND customer_id IS NULL) OR (c = 'customer_name' AND customer_name IS NULL)
       OR (c = 'customer_surname' AND customer_surname IS NULL) OR (c = 'customer_primary_email' AND customer_primary_email IS NULL)
       OR (c = 'customer_primary_phone' AND customer_primary_phone IS NULL)
    UNION ALL
    SELECT 'cards', 'customer_card_id', 'not_null', NULL, NULL FROM cards WHERE customer_card_id IS NULL
    UNION ALL
    SELECT 'sku_groups', c, 'not_null', CAST(group_id AS VARCHAR), NULL
    FROM sku_groups, (VALUES ('group_id'), ('group_name')) t(c)
    WHERE (c = 'group_id' AND group_id IS NULL) OR (c = 'group_name' AND group_name IS NULL)
    UNION ALL
    SELECT 'products', c, 'not_null', CAST(sku_id AS VARCHAR), NULL
    FROM products, (VALUES ('sku_id'), ('sku_name')) t(c)
    WHERE (c = 'sku_id' AND sku_id IS NULL) OR (c = 'sku_name' AND sku_name IS NULL)
    UNION ALL
    SELECT 'store_prices', c, r, CAST(transaction_store_id AS VARCHAR) || '/' || CAST(sku_id AS VARCHAR),
           CASE WHEN r = 'non_negative' THEN CAST(CASE c WHEN 'sku_purchase_price' THEN sku_purchase_price ELSE sku_retail_price END AS VARCHAR) END
    FROM store_prices, (VALUES ('transaction_store_id', 'not_null'), ('sku_id', 'not_null'), ('sku_purchase_price', 'not_null'),
                               ('sku_retail_price', 'not_null'), ('sku_purchase_price', 'non_negative'), ('sku_retail_price', 'non_negative')) t(c, r)
    WHERE (r = 'not_null' AND ((c = 'transaction_store_id' AND transaction_store_id IS NULL) OR (c = 'sku_id' AND sku_id IS NULL)
            OR (c = 'sku_purchase_price' AND sku_purchase_price IS NULL) OR (c = 'sku_retail_price' AND sku_retail_price IS NULL)))
       OR (r = 'non_negative' AND ((c = 'sku_purchase_price' AND sku_purchase_price < 0) OR (c = 'sku_retail_price' AND sku_retail_price < 0)))
    UNION ALL
    SELECT 'receipts', c, 'not_null', CAST(transaction_id AS VARCHAR), NULL
    FROM receipts, (VALUES ('transaction_id'), ('transaction_summ'), ('transaction_datetime'), ('transaction_store_id')) t(c)
    WHERE (c = 'transaction_id' AND transaction_id IS NULL) OR (c = 'transaction_summ' AND transaction_summ IS NULL)
       OR (c = 'transaction_datetime' AND transaction_datetime IS NULL) OR (c = 'transaction_store_id' AND transaction_store_id IS NULL)
    UNION ALL
    SELECT 'receipt_lines', c, 'not_null', CAST(transaction_id AS VARCHAR) || '/' || CAST(sku_id AS VARCHAR), NULL
    FROM receipt_lines, (VALUES ('transaction_id'), ('sku_id'), ('sku_amount'), ('sku_summ'), ('sku_summ_paid'), ('sku_discount')) t(c)
    WHERE (c = 'transaction_id' AND transaction_id IS NULL) OR (c = 'sku_id' AND sku_id IS NULL) OR (c = 'sku_amount' AND sku_amount IS NULL)
       OR (c = 'sku_summ' AND sku_summ IS NULL) OR (c = 'sku_summ_paid' AND sku_summ_paid IS NULL) OR (c = 'sku_discount' AND sku_discount IS NULL)
    UNION ALL
    SELECT 'analysis_date', 'analysis_formation', 'not_null', NULL, NULL FROM analysis_date WHERE analysis_formation IS NULL
)
SELECT DISTINCT * FROM v
),
validate_unique_keys AS (
WITH keyed AS (
    SELECT 'personal_info' AS table_name, customer_id AS key_value, count(*) AS row_count,
           count(DISTINCT (customer_id, customer_name, customer_surname, customer_primary_email, customer_primary_phone)) AS distinct_rows
    FROM personal_info WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'cards', customer_card_id, count(*), count(DISTINCT (customer_card_id, customer_id))
    FROM cards WHERE customer_card_id IS NOT NULL GROUP BY customer_card_id
    UNION ALL
    SELECT 'sku_groups', group_id, count(*), count(DISTINCT (group_id, group_name))
    FROM sku_groups WHERE group_id IS NOT NULL GROUP BY group_id
    UNION ALL
    SELECT 'products', sku_id, count(*), count(DISTINCT (sku_id, sku_name, group_id))
    FROM products WHERE sku_id IS NOT NULL GROUP BY sku_id
    UNION ALL
    SELECT 'receipts', transaction_id, count(*),
           count(DISTINCT (transaction_id, customer_card_id, transaction_summ, transaction_datetime, transaction_store_id))
    FROM receipts WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT * FROM keyed WHERE row_count > 1
),
validate_references AS (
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
)
SELECT table_name, column_name, rule, count(*) AS violations
FROM (SELECT table_name, column_name, rule FROM validate_names
      UNION ALL SELECT table_name, column_name, rule FROM validate_emails
      UNION ALL SELECT table_name, column_name, rule FROM validate_phones
      UNION ALL SELECT table_name, column_name, rule FROM validate_values)
GROUP BY table_name, column_name, rule
UNION ALL
SELECT table_name,
       CASE table_name WHEN 'personal_info' THEN 'customer_id' WHEN 'cards' THEN 'customer_card_id'
            WHEN 'sku_groups' THEN 'group_id' WHEN 'products' THEN 'sku_id' ELSE 'transaction_id' END,
       'unique_key', count(*)
FROM validate_unique_keys GROUP BY table_name
UNION ALL
SELECT table_name, column_name, 'reference', count(*) FROM validate_references GROUP BY table_name, column_name
UNION ALL
SELECT 'analysis_date', 'analysis_formation', 'single_row', 1 FROM (SELECT count(*) AS n FROM analysis_date) WHERE n <> 1
