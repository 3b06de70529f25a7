WITH base AS (
  SELECT member_id, upline_id, sponsor_id, tree_lo, tree_hi, tree_pos, tree_depth, level, prev_level,
         prev_level_2, personal_sales, group_sales, downline_sales, balance, group_id, region_id, points_balance
  FROM members WHERE terminated = 0 AND member_id <> 1), leaders AS (
  SELECT a.member_id, count(*) AS n FROM base a JOIN base d
    ON d.tree_pos BETWEEN a.tree_lo + 1 AND a.tree_hi AND d.tree_depth - a.tree_depth BETWEEN 0 AND 3
    AND d.level >= 2 AND d.member_id <> a.member_id
  GROUP BY a.member_id),
rstats AS (SELECT sponsor_id, count(*) AS active_recruits,
           CAST(sum(personal_sales) AS DECIMAL(18,2)) AS recruit_sales
         FROM base WHERE personal_sales <> 0 GROUP BY sponsor_id),
newperf AS (
  SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE state END AS state) FROM performance
  WHERE state IS NULL OR state NOT IN (0, 2)
  UNION ALL
  SELECT base.*, coalesce(leaders.n, 0) AS qualified_leaders, coalesce(r.active_recruits, 0) AS active_recruits,
         coalesce(r.recruit_sales, CAST(0 AS DECIMAL(18,2))) AS recruit_sales, 1 AS state
  FROM base LEFT JOIN leaders USING (member_id) LEFT JOIN rstats r ON r.sponsor_id = base.member_id) SELECT * FROM newperf
