SELECT member_id, child_id, prev_level, upline_id, state FROM recruits
UNION ALL
SELECT sponsor_id, member_id, prev_level, upline_id, 0 FROM performance WHERE state = 1 AND sponsor_id <> 0
