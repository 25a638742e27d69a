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
