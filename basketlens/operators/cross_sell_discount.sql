SELECT f.customer_id, f.group_id, f.funded, f.offer_discount_depth FROM xs_funding f JOIN xs_ranked r USING (customer_id, group_id) WHERE r.group_rank <= 5
