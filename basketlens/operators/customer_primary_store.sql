SELECT customer_id, customer_primary_store FROM profile
