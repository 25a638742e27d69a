, lg_rows AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, group_id ORDER BY transaction_datetime, transaction_id, sku_id) AS pos
    FROM win WHERE group_id IS NOT NULL
), lg_pair AS (
    SELECT customer_id, group_id, min(transaction_datetime) AS first_ts, max(transaction_datetime) AS last_ts,
           count(*) AS n,
           (trunc((epoch(max(transaction_datetime)) - epoch(min(transaction_datetime))) / 86400) + 1) / count(*) AS freq,
           count(*) FILTER (WHERE sku_discount > 0) / count(*) AS share
    FROM lg_rows GROUP BY customer_id, group_id
), lg_aff AS (
    SELECT p.customer_id, p.group_id, p.n / count(*) AS a
    FROM lg_pair p JOIN win w ON w.customer_id = p.customer_id AND w.transaction_datetime BETWEEN p.first_ts AND p.last_ts
    GROUP BY p.customer_id, p.group_id, p.n
), lg_gaps AS (
    SELECT customer_id, group_id,
           trunc((epoch(transaction_datetime) - epoch(lag(transaction_datetime) OVER (PARTITION BY customer_id, group_id ORDER BY pos))) / 86400) AS gap
    FROM lg_rows
), lg_stab AS (
    SELECT p.customer_id, p.group_id, coalesce(avg(abs(g.gap - p.freq) / p.freq), 0) AS s
    FROM lg_pair p LEFT JOIN lg_gaps g ON g.customer_id = p.customer_id AND g.group_id = p.group_id AND g.gap IS NOT NULL
    GROUP BY p.customer_id, p.group_id
)
SELECT p.customer_id, p.group_id, p.n AS group_purchase, lg_aff.a AS group_affinity_index,
       trunc((epoch(fin.fin) - epoch(p.last_ts)) / 86400) / p.freq AS group_churn_rate,
       lg_stab.s AS group_stability_index, money.margin AS group_margin, p.share AS group_discount_share,
       coalesce(money.min_disc, 0) AS group_minimum_discount, coalesce(money.avg_disc, 0) AS group_average_discount
FROM lg_pair p CROSS JOIN fin
JOIN lg_aff USING (customer_id, group_id) JOIN lg_stab USING (customer_id, group_id) JOIN money USING (customer_id, group_id)
