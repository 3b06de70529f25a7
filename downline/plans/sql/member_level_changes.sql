WITH g AS (SELECT member_id, count(*) FILTER (WHERE state = 1) AS n1, count(*) FILTER (WHERE state = 2) AS n2,
  max(prev_level) FILTER (WHERE state = 1) AS new_level, max(prev_level) FILTER (WHERE state = 2) AS old_level
  FROM performance GROUP BY member_id)
SELECT member_id, old_level, new_level,
  CASE WHEN old_level IS NULL OR new_level IS NULL THEN 'unknown' WHEN new_level > old_level THEN 'up' ELSE 'down' END AS direction
FROM g WHERE n1 = 1 AND n2 = 1 AND old_level IS DISTINCT FROM new_level
