SELECT customer_id, customer_average_check, customer_average_check_segment FROM profile
