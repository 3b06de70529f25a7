WITH f AS (SELECT period, min(loaded_at) AS first FROM sales_history GROUP BY period)
SELECT s.period, count(DISTINCT s.member_id) AS members, count(DISTINCT s.group_id) AS groups, count(*) AS rows,
  count(*) FILTER (WHERE s.loaded_at > f.first + INTERVAL 28 DAYS) AS late
FROM sales_history s JOIN f USING (period) GROUP BY s.period
