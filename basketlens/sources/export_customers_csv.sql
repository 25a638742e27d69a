SELECT (coalesce(CAST(customer_id AS VARCHAR), '')) || ';' || (CASE WHEN customer_name IS NULL THEN '' WHEN contains(customer_name, ';') OR contains(customer_name, '"') OR contains(customer_name, chr(13)) OR contains(customer_name, chr(10)) OR customer_name = '' THEN '"' || replace(customer_name, '"', '""') || '"' ELSE customer_name END) || ';' || (CASE WHEN customer_surname IS NULL THEN '' WHEN contains(customer_surname, ';') OR contains(customer_surname, '"') OR contains(customer_surname, chr(13)) OR contains(customer_surname, chr(10)) OR customer_surname = '' THEN '"' || replace(customer_surname, '"', '""') || '"' ELSE customer_surname END) || ';' || (CASE WHEN customer_primary_email IS NULL THEN '' WHEN contains(customer_primary_email, ';') OR contains(customer_primary_email, '"') OR contains(customer_primary_email, chr(13)) OR contains(customer_primary_email, chr(10)) OR customer_primary_email = '' THEN '"' || replace(customer_primary_email, '"', '""') || '"' ELSE customer_primary_email END) || ';' || (CASE WHEN customer_primary_phone IS NULL THEN '' WHEN contains(customer_primary_phone, ';') OR contains(customer_primary_phone, '"') OR contains(customer_primary_phone, chr(13)) OR contains(customer_primary_phone, chr(10)) OR customer_primary_phone = '' THEN '"' || replace(customer_primary_phone, '"', '""') || '"' ELSE customer_primary_phone END) AS record
FROM personal_info
