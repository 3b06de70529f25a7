SELECT group_id AS member_id, member_id AS child_id FROM sales_history
WHERE period = (SELECT max(period) FROM sales_history)
