SELECT customer_id, group_id, CAST(5 * (floor(20 * group_minimum_discount) + 1) AS DECIMAL(10,4)) AS offer_discount_depth FROM grp
