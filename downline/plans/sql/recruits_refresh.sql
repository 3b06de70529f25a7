WITH cand AS (SELECT sponsor_id AS member_id, member_id AS child_id, min(upline_id) AS upline_id FROM members
  WHERE terminated = 0 AND tree_lo = 0 AND tree_pos = 0 AND tree_hi = 0 AND joined_at IS NOT NULL AND sponsor_id <> 0
  GROUP BY ALL)
SELECT * FROM recruits
UNION ALL
SELECT c.member_id, c.child_id, 0, c.upline_id, 1 FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM recruits t WHERE t.state = 1
                  AND t.member_id IS NOT DISTINCT FROM c.member_id AND t.child_id IS NOT DISTINCT FROM c.child_id)
