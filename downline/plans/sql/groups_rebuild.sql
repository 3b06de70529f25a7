SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM group_members WHERE state IS NULL OR state = 1 OR state < 0
UNION ALL
SELECT group_id, member_id, 1 FROM sales_history WHERE period = (SELECT max(period) FROM sales_history)
