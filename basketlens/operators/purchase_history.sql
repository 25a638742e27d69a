SELECT customer_id, transaction_id, transaction_datetime, group_id,
       CAST(sum(sku_cost) AS DECIMAL(38,23)) AS group_cost,
       CAST(sum(sku_summ) AS DECIMAL(30,10)) AS group_summ,
       CAST(sum(sku_summ_paid) AS DECIMAL(30,10)) AS group_summ_paid
FROM sales_lines
GROUP BY customer_id, transaction_id, transaction_datetime, group_id
