SELECT transaction_store_id, sku_id, count(*) AS price_rows,
       count(DISTINCT (sku_purchase_price, sku_retail_price)) AS distinct_prices,
       min(sku_retail_price) AS min_retail_price, max(sku_retail_price) AS max_retail_price
FROM store_prices GROUP BY transaction_store_id, sku_id HAVING count(*) > 1
