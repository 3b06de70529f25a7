WITH nodes AS (SELECT DISTINCT member_id, tree_pos, tree_lo, tree_hi, prev_level FROM performance WHERE state = 1),
under AS (SELECT DISTINCT a.member_id AS a, d.member_id AS d FROM nodes a JOIN nodes d ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi),
brk AS (SELECT DISTINCT a.member_id AS a, a.prev_level AS lvl, b.member_id AS b FROM nodes a
        JOIN under u ON u.a = a.member_id
        JOIN nodes b ON b.member_id = u.d AND b.member_id <> a.member_id AND b.prev_level >= a.prev_level
        WHERE EXISTS (SELECT 1 FROM nodes x WHERE x.member_id = a.member_id AND b.tree_pos BETWEEN x.tree_lo AND x.tree_hi)),
cut AS (SELECT a, lvl, b AS d FROM brk UNION SELECT brk.a, brk.lvl, u.d FROM brk JOIN under u ON u.a = brk.b),
fam AS (SELECT DISTINCT a.member_id AS a, d.member_id AS d FROM nodes a
        JOIN nodes d ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
        LEFT JOIN cut c ON c.a = a.member_id AND c.lvl = a.prev_level AND c.d = d.member_id WHERE c.a IS NULL)
SELECT a AS member_id, d AS child_id FROM fam
