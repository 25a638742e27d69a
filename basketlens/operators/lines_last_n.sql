, newest_n AS (
    SELECT customer_id, transaction_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS pos
    FROM (SELECT DISTINCT customer_id, transaction_id, transaction_datetime FROM sales_lines)
)
SELECT s.* FROM sales_lines s JOIN newest_n r USING (customer_id, transaction_id) WHERE r.pos <= 10
