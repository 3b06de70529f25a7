SELECT period, group_id AS member_id, member_id AS child_id, count(*) AS rows FROM sales_history GROUP BY ALL
