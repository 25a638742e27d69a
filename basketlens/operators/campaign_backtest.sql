-- as of: SELECT least(analysis_formation - INTERVAL 182 DAY, (SELECT max(transaction_datetime) FROM receipts)) AS fin FROM analysis_date
, later AS (
    SELECT c.*, g.group_name
    FROM customer_lines c CROSS JOIN analysis_date d
    LEFT JOIN products p USING (sku_id) LEFT JOIN sku_groups g USING (group_id)
    WHERE c.transaction_datetime > d.analysis_formation - INTERVAL 182 DAY AND c.transaction_datetime <= d.analysis_formation
), after AS (
    SELECT customer_id, count(*) AS n, sum(transaction_summ) AS summ
    FROM (SELECT DISTINCT customer_id, transaction_id, transaction_summ FROM later) GROUP BY customer_id
)
SELECT o.customer_id, o.group_name, o.required_check_measure, CAST(o.offer_discount_depth AS DECIMAL(10,4)) AS offer_discount_depth,
       coalesce(a.n, 0) AS visits_after, CAST(a.summ AS DOUBLE) / a.n AS average_check_after,
       coalesce(a.summ >= o.required_check_measure * a.n, false) AS target_met,
       EXISTS (SELECT 1 FROM later l WHERE l.customer_id = o.customer_id AND l.group_name = o.group_name) AS group_bought
FROM avg_check_offers o LEFT JOIN after a USING (customer_id)
