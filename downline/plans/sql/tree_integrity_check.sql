WITH u AS (SELECT member_id AS upline_id, tree_pos AS u_pos, tree_hi AS u_hi, tree_depth AS u_depth
           FROM members WHERE tree_hi > 0),
m AS (SELECT * FROM members LEFT JOIN u USING (upline_id))
SELECT member_id, 'null_coordinate' AS rule FROM m
  WHERE tree_lo IS NULL OR tree_hi IS NULL OR tree_pos IS NULL OR tree_depth IS NULL
UNION ALL SELECT member_id, 'partial_zero' FROM m
  WHERE (tree_lo = 0)::INT + (tree_pos = 0)::INT + (tree_hi = 0)::INT BETWEEN 1 AND 2
UNION ALL SELECT member_id, 'interval' FROM m WHERE tree_hi > 0 AND tree_lo IS NOT NULL AND NOT (tree_pos BETWEEN tree_lo AND tree_hi)
UNION ALL SELECT member_id, 'outside_upline' FROM m
  WHERE tree_hi > 0 AND u_hi IS NOT NULL AND u_pos IS NOT NULL AND tree_pos IS NOT NULL AND NOT (u_pos < tree_pos AND tree_pos <= u_hi)
UNION ALL SELECT member_id, 'depth' FROM m WHERE tree_hi > 0 AND u_hi IS NOT NULL AND tree_depth <> u_depth + 1
