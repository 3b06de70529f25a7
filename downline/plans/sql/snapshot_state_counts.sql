SELECT 'performance' AS table_name, state, count(*) AS rows, count(DISTINCT member_id) AS distinct_keys,
  (state IS NULL OR state = 0 OR state > 2) AS leftover FROM performance GROUP BY state
UNION ALL SELECT 'family', state, count(*), count(DISTINCT (member_id, child_id)), (state IS NULL OR state = 0 OR state > 2) FROM family GROUP BY state
UNION ALL SELECT 'descendants', state, count(*), count(DISTINCT (member_id, child_id)), (state IS NULL OR state = 0 OR state > 2) FROM descendants GROUP BY state
UNION ALL SELECT 'recruits', state, count(*), count(DISTINCT (member_id, child_id)), (state IS NULL OR state = 0 OR state > 2) FROM recruits GROUP BY state
UNION ALL SELECT 'group_members', state, count(*), count(DISTINCT (member_id, child_id)), (state IS NULL OR state = 0 OR state > 2) FROM group_members GROUP BY state
