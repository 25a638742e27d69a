, before_per AS (
    SELECT customer_id, avg(transaction_summ) AS avg_check,
           (epoch(max(transaction_datetime)) - epoch(min(transaction_datetime))) / 86400.0 / count(*) AS freq,
           (epoch((SELECT fin - INTERVAL 182 DAY FROM fin)) - epoch(max(transaction_datetime))) / 86400.0 AS inactive
    FROM visits WHERE transaction_datetime <= (SELECT fin - INTERVAL 182 DAY FROM fin) GROUP BY customer_id
), before_ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_check DESC, customer_id) AS r_check,
              row_number() OVER (ORDER BY freq, customer_id) AS r_freq, count(*) OVER () AS total,
              CASE WHEN freq <> 0 THEN inactive / freq END AS churn
    FROM before_per
), before_seg AS (
    SELECT customer_id,
           CAST(9 * (CASE WHEN 10 * r_check <= total THEN 2 WHEN 100 * r_check <= 35 * total THEN 1 ELSE 0 END)
              + 3 * (CASE WHEN 10 * r_freq <= total THEN 2 WHEN 100 * r_freq <= 35 * total THEN 1 ELSE 0 END)
              + (CASE WHEN churn IS NULL THEN NULL WHEN churn <= 2 THEN 0 WHEN churn <= 5 THEN 1 ELSE 2 END) + 1
                AS INTEGER) AS seg
    FROM before_ranked
), after_per AS (
    SELECT customer_id, avg(transaction_summ) AS avg_check,
           (epoch(max(transaction_datetime)) - epoch(min(transaction_datetime))) / 86400.0 / count(*) AS freq,
           (epoch((SELECT fin FROM fin)) - epoch(max(transaction_datetime))) / 86400.0 AS inactive
    FROM visits WHERE transaction_datetime <= (SELECT fin FROM fin) GROUP BY customer_id
), after_ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_check DESC, customer_id) AS r_check,
              row_number() OVER (ORDER BY freq, customer_id) AS r_freq, count(*) OVER () AS total,
              CASE WHEN freq <> 0 THEN inactive / freq END AS churn
    FROM after_per
), after_seg AS (
    SELECT customer_id,
           CAST(9 * (CASE WHEN 10 * r_check <= total THEN 2 WHEN 100 * r_check <= 35 * total THEN 1 ELSE 0 END)
              + 3 * (CASE WHEN 10 * r_freq <= total THEN 2 WHEN 100 * r_freq <= 35 * total THEN 1 ELSE 0 END)
              + (CASE WHEN churn IS NULL THEN NULL WHEN churn <= 2 THEN 0 WHEN churn <= 5 THEN 1 ELSE 2 END) + 1
                AS INTEGER) AS seg
    FROM after_ranked
)
SELECT b.seg AS from_segment, a.seg AS to_segment, count(*) AS customers
FROM before_seg b FULL OUTER JOIN after_seg a USING (customer_id)
GROUP BY b.seg, a.seg
