SELECT sponsor_id AS member_id, member_id AS child_id, prev_level, upline_id FROM performance WHERE state = 1 AND sponsor_id <> 0
