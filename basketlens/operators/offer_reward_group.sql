SELECT customer_id, group_id, group_name, CAST(aff AS DECIMAL(10,4)) AS group_affinity_index, CAST(depth AS DECIMAL(10,4)) AS offer_discount_depth FROM reward
