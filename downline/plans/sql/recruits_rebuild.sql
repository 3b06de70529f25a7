SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM recruits WHERE state IS NULL OR state = 1 OR state < 0
UNION ALL
SELECT sponsor_id, member_id, prev_level, upline_id, 1 FROM performance WHERE state = 1 AND sponsor_id <> 0
