, lc_per AS (
    SELECT customer_id, avg(transaction_summ) AS avg_check,
           (epoch(max(transaction_datetime)) - epoch(min(transaction_datetime))) / 86400.0 / count(*) AS freq,
           (epoch((SELECT fin FROM fin)) - epoch(max(transaction_datetime))) / 86400.0 AS inactive,
           arg_max(transaction_store_id, (transaction_datetime, transaction_store_id)) AS store
    FROM customer_lines GROUP BY customer_id
), lc_ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_check DESC, customer_id) AS r_check,
              row_number() OVER (ORDER BY freq, customer_id) AS r_freq, count(*) OVER () AS total,
              CASE WHEN freq <> 0 THEN inactive / freq END AS churn
    FROM lc_per
), lc_labelled AS (
    SELECT *,
      CASE WHEN 10 * r_check <= total THEN 'High' WHEN 100 * r_check <= 35 * total THEN 'Medium' ELSE 'Low' END AS check_seg,
      CASE WHEN 10 * r_freq <= total THEN 'Often' WHEN 100 * r_freq <= 35 * total THEN 'Occasionally' ELSE 'Rarely' END AS freq_seg,
      CASE WHEN churn IS NULL THEN NULL WHEN churn <= 2 THEN 'Low' WHEN churn <= 5 THEN 'Medium' ELSE 'High' END AS churn_seg
    FROM lc_ranked
)
SELECT customer_id, CAST(avg_check AS DOUBLE) AS customer_average_check, check_seg AS customer_average_check_segment,
       freq AS customer_frequency, freq_seg AS customer_frequency_segment, inactive AS customer_inactive_period,
       churn AS customer_churn_rate, churn_seg AS customer_churn_segment,
       CAST(9 * (CASE check_seg WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END)
          + 3 * (CASE freq_seg WHEN 'Rarely' THEN 0 WHEN 'Occasionally' THEN 1 ELSE 2 END)
          + (CASE churn_seg WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END) + 1 AS INTEGER) AS customer_segment,
       store AS customer_primary_store
FROM lc_labelled
