WITH latest AS (
    SELECT f.* FROM feed_lines f
    WHERE f.file_name LIKE 'customers/%' AND f.line <> ''
      AND f.received_at = (SELECT max(g.received_at) FROM feed_lines g WHERE g.file_name = f.file_name)
), shaped AS (
    SELECT file_name, received_at, line_no,
           CASE WHEN regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 1) = '' THEN NULL WHEN starts_with(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 1), '"') THEN replace(substr(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 1), 2, length(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 1)) - 2), '""', '"') ELSE regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 1) END AS cid_raw,
           CASE WHEN regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 2) = '' THEN NULL WHEN starts_with(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 2), '"') THEN replace(substr(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 2), 2, length(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 2)) - 2), '""', '"') ELSE regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 2) END AS customer_name,
           CASE WHEN regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 3) = '' THEN NULL WHEN starts_with(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 3), '"') THEN replace(substr(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 3), 2, length(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 3)) - 2), '""', '"') ELSE regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 3) END AS customer_surname,
           CASE WHEN regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 4) = '' THEN NULL WHEN starts_with(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 4), '"') THEN replace(substr(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 4), 2, length(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 4)) - 2), '""', '"') ELSE regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 4) END AS customer_primary_email,
           CASE WHEN regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 5) = '' THEN NULL WHEN starts_with(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 5), '"') THEN replace(substr(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 5), 2, length(regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 5)) - 2), '""', '"') ELSE regexp_extract(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)', 5) END AS customer_primary_phone
    FROM latest WHERE regexp_full_match(line, '(?s)("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)')
), kept AS (
    SELECT CAST(cid_raw AS BIGINT) AS customer_id, customer_name, customer_surname, customer_primary_email,
           customer_primary_phone, file_name, received_at, line_no
    FROM shaped
    WHERE regexp_full_match(cid_raw, '-?[0-9]+') AND TRY_CAST(cid_raw AS BIGINT) IS NOT NULL
      AND customer_name IS NOT NULL AND regexp_full_match(customer_name, '[А-Я][а-яё]+|[A-Z][a-z]+')
      AND customer_surname IS NOT NULL AND regexp_full_match(customer_surname, '[А-Я][а-яё]+|[A-Z][a-z]+')
      AND customer_primary_email IS NOT NULL
      AND regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)*[A-Za-z]{2,}')
      AND customer_primary_phone IS NOT NULL AND regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')
)
, winners AS (
    SELECT customer_id, customer_name, customer_surname, customer_primary_email, customer_primary_phone FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS pos
        FROM kept) WHERE pos = 1
)
SELECT * FROM (SELECT DISTINCT * FROM personal_info) p WHERE customer_id NOT IN (SELECT customer_id FROM winners)
UNION ALL
SELECT * FROM winners
