WITH nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY (tree_pos IS NULL OR tree_lo IS NULL OR tree_hi IS NULL), tree_pos NULLS FIRST,
      tree_lo NULLS FIRST, tree_hi NULLS FIRST, tree_depth NULLS FIRST, prev_level NULLS FIRST, level NULLS FIRST,
      personal_sales NULLS FIRST, upline_id NULLS FIRST, sponsor_id NULLS FIRST, prev_level_2 NULLS FIRST,
      group_sales NULLS FIRST, downline_sales NULLS FIRST, balance NULLS FIRST, group_id NULLS FIRST,
      region_id NULLS FIRST, points_balance NULLS FIRST, qualified_leaders NULLS FIRST,
      active_recruits NULLS FIRST, recruit_sales NULLS FIRST) AS rn
    FROM performance WHERE state = 1) WHERE rn = 1), brk AS (SELECT a.member_id AS a, b.member_id AS b, b.tree_lo AS blo, b.tree_hi AS bhi FROM nodes a JOIN nodes b
         ON b.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> b.member_id
         AND b.prev_level >= a.prev_level),
cut AS (SELECT DISTINCT brk.a, d.member_id AS d FROM brk JOIN nodes d ON d.tree_pos BETWEEN brk.blo AND brk.bhi OR d.member_id = brk.b),
pairs AS (SELECT a.member_id AS a, d.member_id AS d FROM nodes a JOIN nodes d
          ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id),
fam AS (SELECT p.a, p.d FROM pairs p LEFT JOIN cut c ON c.a = p.a AND c.d = p.d WHERE c.a IS NULL) SELECT a AS member_id, d AS child_id FROM cut
