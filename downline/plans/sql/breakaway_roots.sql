WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY (tree_pos IS NULL OR tree_lo IS NULL OR tree_hi IS NULL), tree_pos NULLS FIRST,
      tree_lo NULLS FIRST, tree_hi NULLS FIRST, tree_depth NULLS FIRST, prev_level NULLS FIRST, level NULLS FIRST,
      personal_sales NULLS FIRST, upline_id NULLS FIRST, sponsor_id NULLS FIRST, prev_level_2 NULLS FIRST,
      group_sales NULLS FIRST, downline_sales NULLS FIRST, balance NULLS FIRST, group_id NULLS FIRST,
      region_id NULLS FIRST, points_balance NULLS FIRST, qualified_leaders NULLS FIRST,
      active_recruits NULLS FIRST, recruit_sales NULLS FIRST) AS rn
    FROM performance WHERE state = 1) WHERE rn = 1)
SELECT DISTINCT a.member_id, b.member_id AS child_id FROM nodes a JOIN nodes b
  ON b.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> b.member_id AND b.prev_level >= a.prev_level
