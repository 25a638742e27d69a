SELECT customer_id, group_id, CAST(group_rank AS INTEGER) AS group_rank FROM xs_ranked WHERE group_rank <= 5
