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
