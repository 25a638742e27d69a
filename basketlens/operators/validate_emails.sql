SELECT DISTINCT 'personal_info' AS table_name, 'customer_primary_email' AS column_name, 'valid_email' AS rule,
       CAST(customer_id AS VARCHAR) AS row_key, customer_primary_email AS bad_value
FROM personal_info
WHERE customer_primary_email IS NOT NULL
  AND NOT regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)*[A-Za-z]{2,}')
