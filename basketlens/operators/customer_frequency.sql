SELECT customer_id, customer_frequency FROM profile
