WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY (tree_pos IS NULL OR tree_lo IS NULL OR tree_hi IS NULL), tree_pos NULLS FIRST,
      tree_lo NULLS FIRST, tree_hi NULLS FIRST, tree_depth NULLS FIRST, prev_level NULLS FIRST, level NULLS FIRST,
      personal_sales NULLS FIRST, upline_id NULLS FIRST, sponsor_id NULLS FIRST, prev_level_2 NULLS FIRST,
      group_sales NULLS FIRST, downline_sales NULLS FIRST, balance NULLS FIRST, group_id NULLS FIRST,
      region_id NULLS FIRST, points_balance NULLS FIRST, qualified_leaders NULLS FIRST,
      active_recruits NULLS FIRST, recruit_sales NULLS FIRST) AS rn
    FROM performance WHERE state = 1) WHERE rn = 1), elig AS (SELECT DISTINCT member_id FROM performance WHERE state = 1
         AND member_id IN (SELECT member_id FROM performance WHERE prev_level > 1)), cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date),
lab AS (SELECT payee_id, source_id, max(CAST(right(code, 1) AS INTEGER)) AS g FROM payouts, cur
        WHERE period = cur.last_period AND code IN ('POUT1', 'POUT2', 'POUT3') GROUP BY ALL),
dp AS (SELECT DISTINCT a.member_id, d.member_id AS child_id FROM nodes a JOIN nodes d
  ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
  WHERE a.member_id IN (SELECT member_id FROM elig))
SELECT dp.member_id, dp.child_id, coalesce(lab.g, 0) AS generation FROM dp
LEFT JOIN lab ON lab.payee_id = dp.member_id AND lab.source_id = dp.child_id
