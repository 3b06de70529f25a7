WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY (tree_pos IS NULL OR tree_lo IS NULL OR tree_hi IS NULL), tree_pos NULLS FIRST,
      tree_lo NULLS FIRST, tree_hi NULLS FIRST, tree_depth NULLS FIRST, prev_level NULLS FIRST, level NULLS FIRST,
      personal_sales NULLS FIRST, upline_id NULLS FIRST, sponsor_id NULLS FIRST, prev_level_2 NULLS FIRST,
      group_sales NULLS FIRST, downline_sales NULLS FIRST, balance NULLS FIRST, group_id NULLS FIRST,
      region_id NULLS FIRST, points_balance NULLS FIRST, qualified_leaders NULLS FIRST,
      active_recruits NULLS FIRST, recruit_sales NULLS FIRST) AS rn
    FROM performance WHERE state = 1) WHERE rn = 1), elig AS (SELECT DISTINCT member_id FROM performance WHERE state = 1
         AND member_id IN (SELECT member_id FROM performance WHERE prev_level > 1))
SELECT a.member_id, d.member_id AS child_id, d.tree_depth - a.tree_depth AS gap,
  CASE WHEN d.tree_depth - a.tree_depth BETWEEN 1 AND 3 THEN d.tree_depth - a.tree_depth ELSE 0 END AS depth_generation
FROM nodes a JOIN nodes d ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
WHERE a.member_id IN (SELECT member_id FROM elig)
