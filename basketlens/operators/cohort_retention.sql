, dated_visits AS (
    SELECT DISTINCT customer_id, transaction_id, transaction_summ, CAST(date_trunc('month', transaction_datetime) AS DATE) AS month
    FROM customer_lines WHERE transaction_datetime <= (SELECT analysis_formation FROM analysis_date)
), cohorts AS (
    SELECT customer_id, min(month) AS first_month FROM dated_visits GROUP BY customer_id
), sizes AS (
    SELECT first_month, count(*) AS cohort_customers FROM cohorts GROUP BY first_month
)
SELECT first_month, month, cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention, sum(transaction_summ) AS total_summ
FROM dated_visits JOIN cohorts USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, month, cohort_customers
