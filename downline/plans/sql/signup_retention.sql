WITH cohorts AS (
  SELECT c.period AS cohort, c.start_date, count(DISTINCT m.member_id) AS members
  FROM members m JOIN calendar c ON m.joined_at BETWEEN c.start_date AND c.end_date GROUP BY ALL)
SELECT k.cohort, p.period,
  (SELECT count(*) FROM calendar x WHERE x.start_date > k.start_date AND x.start_date <= p.start_date)::INT AS age,
  k.members, count(DISTINCT m.member_id) AS active, count(DISTINCT m.member_id) / k.members AS retention
FROM cohorts k
JOIN calendar p ON p.start_date >= k.start_date AND p.period IN (SELECT period FROM sales_history)
JOIN calendar c ON c.period = k.cohort
LEFT JOIN (SELECT m.member_id, m.joined_at, s.period FROM members m JOIN sales_history s USING (member_id)) m
  ON m.period = p.period AND m.joined_at BETWEEN c.start_date AND c.end_date
GROUP BY k.cohort, k.start_date, k.members, p.period, p.start_date
