SELECT customer_id, required_check_measure FROM target
