SELECT customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id, sku_id, sku_amount,
       sku_retail_price, sku_purchase_price, sku_summ_paid, sku_summ, sku_discount
FROM priced
