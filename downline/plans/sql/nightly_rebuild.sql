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
  FROM base LEFT JOIN leaders USING (member_id) LEFT JOIN rstats r ON r.sponsor_id = base.member_id), nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY (tree_pos IS NULL OR tree_lo IS NULL OR tree_hi IS NULL), tree_pos NULLS FIRST,
      tree_lo NULLS FIRST, tree_hi NULLS FIRST, tree_depth NULLS FIRST, prev_level NULLS FIRST, level NULLS FIRST,
      personal_sales NULLS FIRST, upline_id NULLS FIRST, sponsor_id NULLS FIRST, prev_level_2 NULLS FIRST,
      group_sales NULLS FIRST, downline_sales NULLS FIRST, balance NULLS FIRST, group_id NULLS FIRST,
      region_id NULLS FIRST, points_balance NULLS FIRST, qualified_leaders NULLS FIRST,
      active_recruits NULLS FIRST, recruit_sales NULLS FIRST) AS rn
    FROM newperf WHERE state = 1) WHERE rn = 1), brk AS (SELECT a.member_id AS a, b.member_id AS b, b.tree_lo AS blo, b.tree_hi AS bhi FROM nodes a JOIN nodes b
         ON b.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> b.member_id
         AND b.prev_level >= a.prev_level),
cut AS (SELECT DISTINCT brk.a, d.member_id AS d FROM brk JOIN nodes d ON d.tree_pos BETWEEN brk.blo AND brk.bhi OR d.member_id = brk.b),
pairs AS (SELECT a.member_id AS a, d.member_id AS d FROM nodes a JOIN nodes d
          ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id),
fam AS (SELECT p.a, p.d FROM pairs p LEFT JOIN cut c ON c.a = p.a AND c.d = p.d WHERE c.a IS NULL), elig AS (SELECT DISTINCT member_id FROM newperf WHERE state = 1
         AND member_id IN (SELECT member_id FROM newperf WHERE prev_level > 1)), cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date), lab AS (SELECT payee_id, source_id, max(CAST(right(code, 1) AS INTEGER)) AS g FROM payouts, cur
        WHERE period = cur.last_period AND code IN ('POUT1', 'POUT2', 'POUT3') GROUP BY ALL), dp AS (SELECT DISTINCT a.member_id, d.member_id AS child_id FROM nodes a JOIN nodes d
  ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
  WHERE a.member_id IN (SELECT member_id FROM elig)),
fam_t AS (SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM family WHERE state IS NULL OR state = 1 OR state < 0 UNION ALL SELECT a, d, 1 FROM fam),
rec_t AS (SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM recruits WHERE state IS NULL OR state = 1 OR state < 0 UNION ALL SELECT sponsor_id, member_id, prev_level, upline_id, 1 FROM newperf WHERE state = 1 AND sponsor_id <> 0),
des_t AS (SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM descendants WHERE state IS NULL OR state = 1 OR state < 0 UNION ALL SELECT member_id, child_id, 0, 1 FROM dp),
grp_t AS (SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM group_members WHERE state IS NULL OR state = 1 OR state < 0 UNION ALL SELECT group_id, member_id, 1 FROM sales_history WHERE period = (SELECT max(period) FROM sales_history))
SELECT 'performance' AS table_name, state, count(*) AS rows FROM newperf GROUP BY state
UNION ALL SELECT 'family', state, count(*) FROM fam_t GROUP BY state
UNION ALL SELECT 'recruits', state, count(*) FROM rec_t GROUP BY state
UNION ALL SELECT 'descendants', state, count(*) FROM des_t GROUP BY state
UNION ALL SELECT 'group_members', state, count(*) FROM grp_t GROUP BY state
