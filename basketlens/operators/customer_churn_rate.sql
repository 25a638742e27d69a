SELECT customer_id, customer_churn_rate FROM profile
