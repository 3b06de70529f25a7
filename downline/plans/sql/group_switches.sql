WITH l AS (SELECT max(period) AS l FROM sales_history),
cal AS (SELECT period, lag(period) OVER (ORDER BY start_date, period) AS prev FROM calendar),
p AS (SELECT prev AS p FROM cal, l WHERE cal.period = l.l),
per AS (SELECT member_id, period, count(DISTINCT group_id) + max(CASE WHEN group_id IS NULL THEN 1 ELSE 0 END) AS n,
          max(group_id) AS g
        FROM sales_history WHERE period IN (SELECT l FROM l) OR period IN (SELECT p FROM p) GROUP BY ALL)
SELECT o.member_id, o.g AS old_group_id, n.g AS new_group_id FROM per o JOIN per n ON o.member_id = n.member_id
WHERE o.period = (SELECT p FROM p) AND n.period = (SELECT l FROM l) AND o.n = 1 AND n.n = 1
  AND o.g IS DISTINCT FROM n.g
