SELECT sponsor_id AS member_id, member_id AS child_id, upline_id FROM members
WHERE terminated = 0 AND tree_lo = 0 AND tree_pos = 0 AND tree_hi = 0 AND joined_at IS NOT NULL AND sponsor_id <> 0
