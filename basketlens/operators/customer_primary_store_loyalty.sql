, ordered AS (
    SELECT customer_id, transaction_store_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS pos
    FROM visits
), last3 AS (
    SELECT customer_id, count(*) AS n3, min(transaction_store_id) AS lo, max(transaction_store_id) AS hi
    FROM ordered WHERE pos <= 3 GROUP BY customer_id
), per_store AS (
    SELECT customer_id, transaction_store_id, count(*) AS n, min(pos) AS newest
    FROM ordered GROUP BY customer_id, transaction_store_id
), most AS (
    SELECT customer_id, arg_max(transaction_store_id, (n, -newest, transaction_store_id)) AS store
    FROM per_store GROUP BY customer_id
)
SELECT m.customer_id, CASE WHEN l.n3 >= 3 AND l.lo = l.hi THEN l.lo ELSE m.store END AS customer_primary_store
FROM most m JOIN last3 l USING (customer_id)
