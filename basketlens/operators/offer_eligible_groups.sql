SELECT customer_id, group_id, group_name FROM eligible
