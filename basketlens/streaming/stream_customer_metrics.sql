WITH receipt_ok AS (
    SELECT transaction_id FROM (SELECT DISTINCT * FROM receipts) GROUP BY transaction_id HAVING count(*) = 1
), receipts_kept AS (
    SELECT DISTINCT r.* FROM receipts r JOIN receipt_ok USING (transaction_id)
), card_ok AS (
    SELECT customer_card_id FROM (SELECT DISTINCT * FROM cards) GROUP BY customer_card_id HAVING count(*) = 1
), owners AS (
    SELECT DISTINCT c.customer_card_id, c.customer_id FROM cards c JOIN card_ok USING (customer_card_id)
    WHERE c.customer_id IS NOT NULL AND c.customer_id IN (SELECT customer_id FROM personal_info)
)
SELECT o.customer_id, count(*) AS visits, CAST(sum(r.transaction_summ) AS DECIMAL(30,10)) AS total_summ,
       min(r.transaction_datetime) AS first_visit, max(r.transaction_datetime) AS last_visit
FROM receipts_kept r JOIN owners o USING (customer_card_id)
GROUP BY o.customer_id
