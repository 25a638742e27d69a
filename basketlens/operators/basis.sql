-- Shared definitions for the plain-SQL statements of each job (DuckDB dialect).
-- Receipts and cards keep ids whose rows are all identical; lines are kept as
-- they are; a receipt belongs to a customer through a kept card whose owner exists.
WITH receipt_ok AS (
    SELECT transaction_id FROM (SELECT DISTINCT * FROM receipts) GROUP BY transaction_id HAVING count(*) = 1
), receipts_kept AS (
    SELECT DISTINCT r.* FROM receipts r JOIN receipt_ok USING (transaction_id)
), card_ok AS (
    SELECT customer_card_id FROM (SELECT DISTINCT * FROM cards) GROUP BY customer_card_id HAVING count(*) = 1
), cards_kept AS (
    SELECT DISTINCT c.* FROM cards c JOIN card_ok USING (customer_card_id)
), owners AS (
    SELECT customer_card_id, customer_id FROM cards_kept
    WHERE customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM personal_info)
), owned_receipts AS (
    SELECT r.*, o.customer_id FROM receipts_kept r JOIN owners o USING (customer_card_id)
), customer_lines AS (
    SELECT o.customer_id, o.customer_card_id, l.transaction_id, o.transaction_datetime,
           o.transaction_store_id, o.transaction_summ, l.sku_id, l.sku_amount, l.sku_summ,
           l.sku_summ_paid, l.sku_discount
    FROM receipt_lines l JOIN owned_receipts o USING (transaction_id)
), priced AS (
    SELECT c.*, p.group_id, sp.sku_purchase_price, sp.sku_retail_price
    FROM customer_lines c
    JOIN products p ON p.sku_id = c.sku_id
    JOIN store_prices sp ON sp.transaction_store_id = c.transaction_store_id AND sp.sku_id = c.sku_id
), sales_lines AS (
    SELECT customer_id, transaction_id, transaction_datetime, transaction_store_id, transaction_summ,
           sku_id, group_id, sku_amount, sku_summ, sku_summ_paid, sku_discount, sku_purchase_price,
           CAST(sku_amount * sku_purchase_price AS DECIMAL(38,23)) AS sku_cost
    FROM priced
), fin AS (
    SELECT analysis_formation AS fin FROM analysis_date
), win AS (
    SELECT s.* FROM sales_lines s, fin WHERE s.transaction_datetime <= fin.fin
), pair_txn AS (
    SELECT customer_id, group_id, transaction_id, min(transaction_datetime) AS ts,
           min(CASE WHEN sku_summ <> 0 THEN CAST((CAST(sku_discount * 10000000000 AS HUGEINT) * 2000000000000000000 + CAST(sku_summ * 10000000000 AS HUGEINT)) // nullif(2 * CAST(sku_summ * 10000000000 AS HUGEINT), 0) AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(18,18)) END) AS min_rate,
           count(*) AS line_rows,
           bool_or(sku_discount > 0) AS discounted
    FROM win WHERE group_id IS NOT NULL
    GROUP BY customer_id, group_id, transaction_id
), pair_period AS (
    SELECT customer_id, group_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
           min(min_rate) AS min_rate,
           (trunc((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1) / count(*) AS freq
    FROM pair_txn GROUP BY customer_id, group_id
), visits AS (
    SELECT DISTINCT customer_id, transaction_id, transaction_datetime, transaction_store_id, transaction_summ
    FROM customer_lines
)
, win_visits AS (SELECT DISTINCT customer_id, transaction_id, transaction_datetime FROM win)
, aff AS (
    SELECT p.customer_id, p.group_id, p.n / count(*) AS a
    FROM pair_period p JOIN win_visits v
      ON v.customer_id = p.customer_id AND v.transaction_datetime BETWEEN p.first_ts AND p.last_ts
    GROUP BY p.customer_id, p.group_id, p.n
), gaps AS (
    SELECT customer_id, group_id,
           trunc((epoch(ts) - epoch(lag(ts) OVER (PARTITION BY customer_id, group_id ORDER BY ts, transaction_id))) / 86400) AS gap
    FROM pair_txn
), stab AS (
    SELECT p.customer_id, p.group_id, coalesce(avg(abs(g.gap - p.freq) / p.freq), 0) AS s
    FROM pair_period p LEFT JOIN gaps g
      ON g.customer_id = p.customer_id AND g.group_id = p.group_id AND g.gap IS NOT NULL
    GROUP BY p.customer_id, p.group_id
), money AS (
    SELECT p.customer_id, p.group_id,
           CAST(sum(w.sku_summ_paid) FILTER (WHERE w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY)
                - sum(w.sku_cost) FILTER (WHERE w.transaction_datetime >= fin.fin - INTERVAL 100051 DAY)
                AS DECIMAL(38,23)) AS margin,
           min(CAST((CAST(w.sku_discount * 10000000000 AS HUGEINT) * 2000000000000000000 + CAST(w.sku_summ * 10000000000 AS HUGEINT)) // nullif(2 * CAST(w.sku_summ * 10000000000 AS HUGEINT), 0) AS DECIMAL(38,0)) * CAST('0.000000000000000001' AS DECIMAL(18,18))) FILTER (WHERE w.sku_discount > 0 AND w.sku_summ <> 0) AS min_disc,
           CAST(sum(w.sku_summ_paid) FILTER (WHERE w.sku_discount > 0) AS DOUBLE)
             / nullif(CAST(sum(w.sku_summ) FILTER (WHERE w.sku_discount > 0) AS DOUBLE), 0) AS avg_disc
    FROM pair_period p CROSS JOIN fin
    JOIN win w ON w.customer_id = p.customer_id AND w.group_id = p.group_id
    GROUP BY p.customer_id, p.group_id
), share AS (
    SELECT customer_id, group_id, count(*) FILTER (WHERE discounted) / count(*) AS d
    FROM pair_txn GROUP BY customer_id, group_id
)
, grp AS (
SELECT p.customer_id, p.group_id, aff.a AS group_affinity_index,
       trunc((epoch(fin.fin) - epoch(p.last_ts)) / 86400) / p.freq AS group_churn_rate,
       stab.s AS group_stability_index, money.margin AS group_margin, share.d AS group_discount_share,
       coalesce(money.min_disc, 0) AS group_minimum_discount, coalesce(money.avg_disc, 0) AS group_average_discount
FROM pair_period p CROSS JOIN fin
JOIN aff USING (customer_id, group_id) JOIN stab USING (customer_id, group_id)
JOIN money USING (customer_id, group_id) JOIN share USING (customer_id, group_id)
)
, per_customer AS (
    SELECT customer_id, avg(transaction_summ) AS avg_check,
           (epoch(max(transaction_datetime)) - epoch(min(transaction_datetime))) / 86400.0 / count(*) AS freq,
           (epoch((SELECT fin FROM fin)) - epoch(max(transaction_datetime))) / 86400.0 AS inactive,
           arg_max(transaction_store_id, (transaction_datetime, transaction_store_id)) AS store
    FROM visits GROUP BY customer_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_check DESC, customer_id) AS r_check,
              row_number() OVER (ORDER BY freq, customer_id) AS r_freq,
              count(*) OVER () AS total,
              CASE WHEN freq <> 0 THEN inactive / freq END AS churn
    FROM per_customer
), labelled AS (
    SELECT *,
      CASE WHEN 10 * r_check <= total THEN 'High' WHEN 100 * r_check <= 35 * total THEN 'Medium' ELSE 'Low' END AS check_seg,
      CASE WHEN 10 * r_freq <= total THEN 'Often' WHEN 100 * r_freq <= 35 * total THEN 'Occasionally' ELSE 'Rarely' END AS freq_seg,
      CASE WHEN churn IS NULL THEN NULL WHEN churn <= 2 THEN 'Low' WHEN churn <= 5 THEN 'Medium' ELSE 'High' END AS churn_seg
    FROM ranked
)
, profile AS (
SELECT customer_id, CAST(avg_check AS DOUBLE) AS customer_average_check, check_seg AS customer_average_check_segment,
       freq AS customer_frequency, freq_seg AS customer_frequency_segment, inactive AS customer_inactive_period,
       churn AS customer_churn_rate, churn_seg AS customer_churn_segment,
       CAST(9 * (CASE check_seg WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END)
          + 3 * (CASE freq_seg WHEN 'Rarely' THEN 0 WHEN 'Occasionally' THEN 1 ELSE 2 END)
          + (CASE churn_seg WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END) + 1 AS INTEGER) AS customer_segment,
       store AS customer_primary_store
FROM labelled
)
, named_groups AS (
    SELECT group_id, min(group_name) AS group_name FROM sku_groups GROUP BY group_id
), eligible AS (
    SELECT g.*, n.group_name,
           5 * (floor(20 * g.group_minimum_discount) + 1) AS depth
    FROM grp g JOIN named_groups n USING (group_id)
    WHERE g.group_churn_rate <= 3 AND 100 * g.group_discount_share < 70
), funded AS (
    SELECT *, round(CAST(group_affinity_index AS DECIMAL(38,18)), 4) AS aff FROM eligible
    WHERE round(group_margin * 30 / 100, 4) > depth
), reward AS (
    SELECT * FROM funded f
    WHERE aff = (SELECT max(aff) FROM funded f2 WHERE f2.customer_id = f.customer_id)
), target AS (
    SELECT customer_id, CAST((CAST(sum(transaction_summ) * 10000000000 AS HUGEINT) * 115 * 2 + count(*) * 100000000 * 2 // 2) // (count(*) * 100000000 * 2) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(4,4)) AS required_check_measure
    FROM (SELECT DISTINCT customer_id, transaction_id, transaction_summ FROM win)
    GROUP BY customer_id
), avg_check_offers AS (
    SELECT t.customer_id, t.required_check_measure, r.group_name, r.depth AS offer_discount_depth
    FROM target t JOIN reward r USING (customer_id)
), visit_target AS (
    SELECT customer_id, CAST(round(30 / customer_frequency) AS BIGINT) + 1 AS required_transactions_count
    FROM profile WHERE customer_frequency > 0
), xs_counts AS (
    SELECT customer_id, group_id, transaction_store_id, sku_id, count(*) AS k_rows,
           max(sku_retail_price - sku_purchase_price) AS max_margin,
           bool_or(sku_retail_price > 0 AND (sku_retail_price - sku_purchase_price) * 30 / 100 / sku_retail_price
                   >= 1.05 * 0) AS any_zero
    FROM priced WHERE group_id IS NOT NULL
    GROUP BY customer_id, group_id, transaction_store_id, sku_id
), xs_primary AS (
    SELECT c.* FROM xs_counts c JOIN profile p
      ON p.customer_id = c.customer_id AND p.customer_primary_store = c.transaction_store_id
), xs_candidates AS (
    SELECT g.customer_id, g.group_id, g.group_affinity_index, g.group_minimum_discount
    FROM grp g
    WHERE g.group_churn_rate <= 3 AND g.group_stability_index < 0.5
      AND EXISTS (SELECT 1 FROM xs_primary x WHERE x.customer_id = g.customer_id AND x.group_id = g.group_id)
), xs_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY group_id) AS group_rank,
              row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) AS aff_rank
    FROM xs_candidates
), xs_best AS (
    SELECT customer_id, group_id, arg_max(sku_id, (m, -sku_id)) AS sku_id, max(m) AS sku_margin, sum(k) AS k
    FROM (SELECT customer_id, group_id, sku_id, max(max_margin) AS m, sum(k_rows) AS k
          FROM xs_primary GROUP BY customer_id, group_id, sku_id)
    GROUP BY customer_id, group_id
), xs_best_named AS (
    SELECT b.*, p.sku_name FROM xs_best b JOIN products p USING (sku_id)
), xs_parts AS (
    SELECT c.customer_id, c.group_id, b.k,
           sum(x.k_rows) AS t,
           sum(CASE WHEN p.sku_name = b.sku_name THEN x.k_rows ELSE 0 END) AS m_name,
           sum(CASE WHEN x.sku_id = b.sku_id THEN x.k_rows ELSE 0 END) AS m_id
    FROM xs_candidates c
    JOIN xs_best_named b USING (customer_id, group_id)
    JOIN xs_counts x ON x.customer_id = c.customer_id AND x.group_id = c.group_id
    JOIN products p ON p.sku_id = x.sku_id
    GROUP BY c.customer_id, c.group_id, b.k
), xs_share AS (
    SELECT CAST(sum(k * m_name) AS DOUBLE) / CAST(sum(k * t) AS DOUBLE) AS sku_share FROM xs_parts
), xs_funding AS (
    SELECT c.customer_id, c.group_id,
           coalesce(bool_or(pr.sku_retail_price > 0 AND
               (pr.sku_retail_price - pr.sku_purchase_price) * 30 / 100 / pr.sku_retail_price
                 >= 1.05 * coalesce(c.group_minimum_discount, 0)), false) AS funded,
           CASE WHEN CAST(round(105 * coalesce(c.group_minimum_discount, 0)) AS INTEGER) = 0 THEN 5
                ELSE CAST(round(105 * coalesce(c.group_minimum_discount, 0)) AS INTEGER) END AS offer_discount_depth
    FROM xs_candidates c
    JOIN profile p ON p.customer_id = c.customer_id
    JOIN priced pr ON pr.customer_id = c.customer_id AND pr.group_id = c.group_id
                   AND pr.transaction_store_id = p.customer_primary_store
    GROUP BY c.customer_id, c.group_id, c.group_minimum_discount
)
