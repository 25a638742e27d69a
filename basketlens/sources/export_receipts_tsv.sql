SELECT CAST(transaction_id AS VARCHAR) || chr(9) || coalesce(CAST(customer_card_id AS VARCHAR), '\N') || chr(9)
       || coalesce(CAST(transaction_summ AS VARCHAR), '\N') || chr(9)
       || coalesce(strftime(transaction_datetime, '%d/%m/%Y %H:%M:%S'), '\N') || chr(9)
       || coalesce(CAST(transaction_store_id AS VARCHAR), '\N') AS line
FROM receipts
