SELECT DISTINCT r.customer_id, b.sku_name, f.offer_discount_depth
FROM xs_ranked r JOIN xs_best_named b USING (customer_id, group_id) JOIN xs_funding f USING (customer_id, group_id)
WHERE r.group_rank <= 5 AND f.funded AND (SELECT sku_share FROM xs_share) < 100
