WITH live AS (SELECT * FROM members WHERE terminated = 0 AND tree_hi > 0),
above AS (SELECT m.member_id, u.member_id AS up,
            row_number() OVER (PARTITION BY m.member_id ORDER BY u.tree_lo DESC, u.tree_hi, u.member_id) AS place,
            count(*) OVER (PARTITION BY m.member_id) AS n
          FROM live m JOIN live u ON u.member_id <> m.member_id AND m.tree_pos BETWEEN u.tree_lo AND u.tree_hi)
SELECT m.member_id, a.up AS live_upline_id, coalesce(a.n, 0) AS live_depth,
  nullif(m.upline_id, 0) IS DISTINCT FROM a.up AS rolled_up
FROM live m LEFT JOIN above a ON a.member_id = m.member_id AND a.place = 1
