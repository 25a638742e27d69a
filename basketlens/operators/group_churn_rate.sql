SELECT p.customer_id, p.group_id, trunc((epoch(fin.fin) - epoch(p.last_ts)) / 86400) / p.freq AS group_churn_rate
FROM pair_period p, fin
