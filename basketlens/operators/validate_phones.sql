SELECT DISTINCT 'personal_info' AS table_name, 'customer_primary_phone' AS column_name, 'valid_phone' AS rule,
       CAST(customer_id AS VARCHAR) AS row_key, customer_primary_phone AS bad_value
FROM personal_info
WHERE customer_primary_phone IS NOT NULL AND NOT regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')
