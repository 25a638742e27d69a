WITH forgotten AS (
    SELECT c.customer_id FROM cards c JOIN receipts r USING (customer_card_id) WHERE c.customer_id IS NOT NULL
    GROUP BY c.customer_id HAVING max(r.transaction_datetime) <= (SELECT analysis_formation - INTERVAL 3 YEAR FROM analysis_date)
)
SELECT 'personal_info' AS table_name, count(*) AS rows_read, count(*) FILTER (customer_id IN (FROM forgotten)) AS rows_removed, 0 AS rows_changed FROM personal_info
UNION ALL
SELECT 'cards', count(*), 0, count(*) FILTER (customer_id IN (FROM forgotten)) FROM cards
UNION ALL
SELECT 'feed_lines', count(*), count(*) FILTER (file_name LIKE 'customers/%' AND regexp_extract(line, '^"?(-?[0-9]+)', 1) IN (SELECT CAST(customer_id AS VARCHAR) FROM forgotten)), 0
FROM feed_lines
