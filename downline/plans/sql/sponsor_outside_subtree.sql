SELECT m.member_id, m.sponsor_id, s.terminated = 1 AS sponsor_terminated
FROM members m JOIN members s ON s.member_id = m.sponsor_id
WHERE m.terminated = 0 AND m.tree_hi > 0 AND s.tree_hi > 0
  AND NOT (m.tree_pos BETWEEN s.tree_lo AND s.tree_hi AND s.member_id <> m.member_id)
