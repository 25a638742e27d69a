SELECT b.customer_id, b.group_id, b.sku_id, b.sku_name, b.sku_margin FROM xs_best_named b JOIN xs_ranked r USING (customer_id, group_id) WHERE r.group_rank <= 5
