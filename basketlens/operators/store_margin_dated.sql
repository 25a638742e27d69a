SELECT transaction_store_id, month, group_id, count(*) AS lines, count(*) - count(price) AS unpriced_lines,
       coalesce(sum(sku_summ_paid) FILTER (price IS NOT NULL), 0) AS summ_paid,
       coalesce(sum(sku_amount * price), 0) AS cost,
       coalesce(sum(sku_summ_paid) FILTER (price IS NOT NULL), 0) - coalesce(sum(sku_amount * price), 0) AS margin
FROM (
    SELECT r.transaction_store_id, CAST(date_trunc('month', r.transaction_datetime) AS DATE) AS month, p.group_id, l.sku_amount, l.sku_summ_paid,
           (SELECT max_by(h.sku_purchase_price, (h.valid_from, h.sku_purchase_price)) FROM price_history h
            WHERE h.transaction_store_id = r.transaction_store_id AND h.sku_id = l.sku_id AND h.valid_from <= r.transaction_datetime) AS price
    FROM receipt_lines l JOIN receipts_kept r USING (transaction_id) LEFT JOIN products p USING (sku_id)
)
GROUP BY transaction_store_id, month, group_id
