SELECT customer_id, customer_inactive_period FROM profile
