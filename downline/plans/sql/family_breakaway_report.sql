WITH nodes AS (SELECT DISTINCT state, member_id AS m, tree_pos, tree_lo, tree_hi, prev_level FROM performance WHERE state IN (1, 2) AND tree_hi > 0),
sales AS (SELECT state, member_id AS m, max(personal_sales) AS s FROM performance WHERE state IN (1, 2) AND tree_hi > 0 GROUP BY ALL),
brk AS (SELECT a.state, a.m AS a, a.tree_lo AS alo, a.tree_hi AS ahi, a.prev_level AS lvl,
          b.m AS b, b.tree_pos AS bpos, b.tree_lo AS blo, b.tree_hi AS bhi, b.prev_level AS blvl
        FROM nodes a JOIN nodes b ON b.state = a.state AND b.m <> a.m AND b.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND b.prev_level >= a.prev_level),
hidden AS (SELECT DISTINCT x.* FROM brk x JOIN brk c ON c.state = x.state AND c.a = x.a AND c.alo = x.alo AND c.ahi = x.ahi AND c.lvl = x.lvl
           AND c.b <> x.b AND x.bpos BETWEEN c.blo AND c.bhi AND c.blo < x.bpos),
free AS (SELECT * FROM brk EXCEPT SELECT * FROM hidden),
taken AS (SELECT DISTINCT f.state, f.a, f.b, d.m FROM free f JOIN nodes d ON d.state = f.state AND d.m <> f.a AND d.tree_pos BETWEEN f.blo AND f.bhi),
sums AS (SELECT t.state, t.a, t.b, count(*) AS n, sum(s.s) AS s FROM taken t JOIN sales s ON s.state = t.state AND s.m = t.m GROUP BY ALL)
SELECT f.state, f.a AS member_id, f.b AS breakaway_id, max(f.blvl) AS breakaway_level, coalesce(any_value(s.n), 0) AS members,
  CAST(coalesce(any_value(s.s), 0) AS DECIMAL(18,2)) AS volume
FROM free f LEFT JOIN sums s ON s.state = f.state AND s.a = f.a AND s.b = f.b GROUP BY f.state, f.a, f.b
