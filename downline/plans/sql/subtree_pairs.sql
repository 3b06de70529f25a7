SELECT DISTINCT a.member_id, d.member_id AS child_id
FROM performance a JOIN performance d ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
WHERE a.state = 1 AND d.state = 1
