WITH latest AS (
    SELECT f.* FROM feed_lines f
    WHERE f.file_name LIKE 'receipts/%' AND f.line <> ''
      AND f.received_at = (SELECT max(g.received_at) FROM feed_lines g WHERE g.file_name = f.file_name)
), fields AS (
    SELECT *, string_split(line, chr(9)) AS f FROM latest
), typed AS (
    SELECT file_name, received_at, line_no, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS transaction_id,
           f[2] AS card_raw,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS card,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{0,10})?') THEN TRY_CAST(f[3] AS DECIMAL(20,10)) END AS summ,
           CASE WHEN regexp_full_match(f[4], '[0-9]{2}([./])[0-9]{2}[./][0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 AND substr(f[4], 3, 1) = substr(f[4], 6, 1)
                THEN TRY_STRPTIME(replace(f[4], '/', '.'), '%d.%m.%Y %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS store
    FROM fields
), source AS (
    SELECT transaction_id, CASE WHEN card_raw = '\N' THEN NULL ELSE card END AS customer_card_id,
           summ AS transaction_summ, ts AS transaction_datetime, store AS transaction_store_id, received_at, file_name, line_no
    FROM typed
    WHERE n = 5 AND transaction_id IS NOT NULL AND (card_raw = '\N' OR card IS NOT NULL) AND summ IS NOT NULL
      AND ts IS NOT NULL AND store IS NOT NULL
), winners AS (
    SELECT transaction_id, customer_card_id, transaction_summ, transaction_datetime, transaction_store_id FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS pos
        FROM source) WHERE pos = 1
)
SELECT * FROM (SELECT DISTINCT * FROM receipts) r WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
UNION ALL
SELECT * FROM winners
