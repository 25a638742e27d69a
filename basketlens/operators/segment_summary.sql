, numbers AS (SELECT CAST(n AS INTEGER) AS customer_segment FROM range(1, 28) t(n))
SELECT n.customer_segment,
       ['Low', 'Medium', 'High'][(n.customer_segment - 1) // 9 + 1] AS average_check_segment,
       ['Rarely', 'Occasionally', 'Often'][((n.customer_segment - 1) // 3) % 3 + 1] AS frequency_segment,
       ['Low', 'Medium', 'High'][(n.customer_segment - 1) % 3 + 1] AS churn_segment,
       count(p.customer_id) AS customers, avg(p.customer_average_check) AS average_check
FROM numbers n LEFT JOIN profile p USING (customer_segment)
GROUP BY n.customer_segment
