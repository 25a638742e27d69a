SELECT customer_id, group_id, a AS group_affinity_index FROM aff
