WITH base AS (
  SELECT member_id, upline_id, sponsor_id, tree_lo, tree_hi, tree_pos, tree_depth, level, prev_level,
         prev_level_2, personal_sales, group_sales, downline_sales, balance, group_id, region_id, points_balance
  FROM members WHERE terminated = 0 AND member_id <> 1)
SELECT a.member_id, d.member_id AS child_id, d.tree_depth - a.tree_depth AS depth_gap FROM base a JOIN base d
  ON d.tree_pos BETWEEN a.tree_lo + 1 AND a.tree_hi AND d.tree_depth - a.tree_depth BETWEEN 0 AND 3
