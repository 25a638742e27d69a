SELECT customer_id, group_id, s AS group_stability_index FROM stab
