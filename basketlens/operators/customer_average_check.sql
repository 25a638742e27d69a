SELECT customer_id, customer_average_check FROM profile
