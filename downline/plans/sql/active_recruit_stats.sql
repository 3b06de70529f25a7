WITH base AS (
  SELECT member_id, upline_id, sponsor_id, tree_lo, tree_hi, tree_pos, tree_depth, level, prev_level,
         prev_level_2, personal_sales, group_sales, downline_sales, balance, group_id, region_id, points_balance
  FROM members WHERE terminated = 0 AND member_id <> 1), rstats AS (SELECT sponsor_id, count(*) AS active_recruits,
           CAST(sum(personal_sales) AS DECIMAL(18,2)) AS recruit_sales
         FROM base WHERE personal_sales <> 0 GROUP BY sponsor_id) SELECT * FROM rstats
