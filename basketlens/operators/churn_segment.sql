SELECT customer_id, customer_churn_rate, customer_churn_segment FROM profile
