WITH nodes AS (SELECT DISTINCT state, member_id, tree_pos, tree_lo, tree_hi, prev_level FROM performance WHERE state IN (1, 2)),
under AS (SELECT DISTINCT a.state, a.member_id AS a, d.member_id AS d FROM nodes a
          JOIN nodes d ON d.state = a.state AND d.tree_pos BETWEEN a.tree_lo AND a.tree_hi),
brk AS (SELECT DISTINCT a.state, a.member_id AS a, a.prev_level AS lvl, b.member_id AS b FROM nodes a
        JOIN under u ON u.state = a.state AND u.a = a.member_id
        JOIN nodes b ON b.state = a.state AND b.member_id = u.d AND b.member_id <> a.member_id AND b.prev_level >= a.prev_level
        WHERE EXISTS (SELECT 1 FROM nodes x WHERE x.state = a.state AND x.member_id = a.member_id AND b.tree_pos BETWEEN x.tree_lo AND x.tree_hi)),
cut AS (SELECT state, a, lvl, b AS d FROM brk
        UNION SELECT brk.state, brk.a, brk.lvl, u.d FROM brk JOIN under u ON u.state = brk.state AND u.a = brk.b),
fam AS (SELECT DISTINCT a.state, a.member_id AS a, d.member_id AS d FROM nodes a
        JOIN nodes d ON d.state = a.state AND d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
        LEFT JOIN cut c ON c.state = a.state AND c.a = a.member_id AND c.lvl = a.prev_level AND c.d = d.member_id WHERE c.a IS NULL)
SELECT a AS member_id, d AS child_id, CASE WHEN min(state) = 1 THEN 'added' ELSE 'removed' END AS change
FROM fam GROUP BY a, d HAVING count(*) = 1
