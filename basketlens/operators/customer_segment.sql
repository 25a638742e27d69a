SELECT customer_id, customer_segment FROM profile
