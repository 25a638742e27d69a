SELECT customer_id, customer_frequency, customer_frequency_segment FROM profile
