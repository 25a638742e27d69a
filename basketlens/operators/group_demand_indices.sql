SELECT customer_id, group_id, a AS group_affinity_index, trunc((epoch(fin.fin) - epoch(p.last_ts)) / 86400) / p.freq AS group_churn_rate, s AS group_stability_index FROM pair_period p CROSS JOIN fin JOIN aff USING (customer_id, group_id) JOIN stab USING (customer_id, group_id)
