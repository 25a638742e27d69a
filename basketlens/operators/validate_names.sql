SELECT DISTINCT 'personal_info' AS table_name, c.column_name, 'valid_name' AS rule,
       CAST(p.customer_id AS VARCHAR) AS row_key, c.bad_value
FROM personal_info p,
     LATERAL (VALUES ('customer_name', p.customer_name), ('customer_surname', p.customer_surname)) c(column_name, bad_value)
WHERE c.bad_value IS NOT NULL AND NOT regexp_full_match(c.bad_value, '[А-Я][а-яё]+|[A-Z][a-z]+')
