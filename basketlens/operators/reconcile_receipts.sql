SELECT transaction_id, any_value(r.transaction_store_id) AS transaction_store_id, any_value(r.transaction_summ) AS transaction_summ,
       count(l.sku_id) AS lines, sum(l.sku_summ) AS lines_summ, any_value(r.transaction_summ) - sum(l.sku_summ) AS difference,
       count(*) FILTER (l.sku_summ_paid <> l.sku_summ - l.sku_discount) AS wrong_paid_lines
FROM receipts_kept r LEFT JOIN receipt_lines l USING (transaction_id)
GROUP BY transaction_id
HAVING count(l.sku_id) = 0 OR any_value(r.transaction_summ) <> sum(l.sku_summ) OR wrong_paid_lines > 0
