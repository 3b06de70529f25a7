WITH sold AS (SELECT DISTINCT member_id FROM sales_history WHERE period = (SELECT max(period) FROM sales_history))
SELECT r.member_id, count(DISTINCT r.child_id) AS recruits,
  count(DISTINCT r.child_id) FILTER (WHERE s.member_id IS NOT NULL) AS active
FROM recruits r LEFT JOIN sold s ON s.member_id = r.child_id WHERE r.state = 1 GROUP BY r.member_id
