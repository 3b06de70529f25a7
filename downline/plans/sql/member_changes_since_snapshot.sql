WITH base AS (
  SELECT member_id, upline_id, sponsor_id, tree_lo, tree_hi, tree_pos, tree_depth, level, prev_level,
         prev_level_2, personal_sales, group_sales, downline_sales, balance, group_id, region_id, points_balance
  FROM members WHERE terminated = 0 AND member_id <> 1), snap AS (SELECT * FROM performance WHERE state = 1),
ids AS (SELECT member_id FROM base UNION SELECT member_id FROM snap),
f AS (SELECT i.member_id,
   EXISTS (SELECT 1 FROM base b WHERE b.member_id = i.member_id) AS in_base,
   EXISTS (SELECT 1 FROM snap s WHERE s.member_id = i.member_id) AS in_snap,
   EXISTS (SELECT 1 FROM base b JOIN snap s USING (member_id) WHERE b.member_id = i.member_id AND (
     b.upline_id IS DISTINCT FROM s.upline_id OR b.sponsor_id IS DISTINCT FROM s.sponsor_id OR
     b.tree_lo IS DISTINCT FROM s.tree_lo OR b.tree_hi IS DISTINCT FROM s.tree_hi OR
     b.tree_pos IS DISTINCT FROM s.tree_pos OR b.tree_depth IS DISTINCT FROM s.tree_depth)) AS moved
  FROM ids i)
SELECT member_id, change FROM (SELECT member_id, CASE WHEN in_base AND NOT in_snap THEN 'new'
  WHEN in_snap AND NOT in_base THEN 'gone' WHEN moved THEN 'moved' END AS change FROM f) WHERE change IS NOT NULL
