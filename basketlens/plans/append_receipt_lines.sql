WITH latest AS (
    SELECT f.* FROM feed_lines f
    WHERE f.file_name LIKE 'lines/%' AND f.line <> ''
      AND f.received_at = (SELECT max(g.received_at) FROM feed_lines g WHERE g.file_name = f.file_name)
), fields AS (
    SELECT *, string_split(line, chr(9)) AS f FROM latest
), typed AS (
    SELECT file_name, received_at, line_no, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS transaction_id,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS sku_id,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{0,10})?') THEN TRY_CAST(f[3] AS DECIMAL(16,10)) END AS sku_amount,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{0,10})?') THEN TRY_CAST(f[4] AS DECIMAL(20,10)) END AS sku_summ,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{0,10})?') THEN TRY_CAST(f[5] AS DECIMAL(20,10)) END AS sku_summ_paid,
           CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{0,10})?') THEN TRY_CAST(f[6] AS DECIMAL(20,10)) END AS sku_discount
    FROM fields
)
SELECT * FROM receipt_lines
UNION ALL
SELECT transaction_id, sku_id, sku_amount, sku_summ, sku_summ_paid, sku_discount
FROM typed
WHERE n = 6 AND transaction_id IS NOT NULL AND sku_id IS NOT NULL AND sku_amount IS NOT NULL AND sku_summ IS NOT NULL
  AND sku_summ_paid IS NOT NULL AND sku_discount IS NOT NULL
