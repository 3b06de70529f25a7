WITH RECURSIVE p AS (SELECT m.member_id AS id, k.member_id AS parent FROM members m
          LEFT JOIN members k ON k.member_id = m.upline_id),
walk AS (
  SELECT id AS start, parent AS cur, CAST([] AS BIGINT[]) AS path FROM p
  UNION ALL
  SELECT w.start, p.parent, list_append(w.path, w.cur) FROM walk w JOIN p ON p.id = w.cur
  WHERE NOT list_contains(w.path, w.cur) AND w.cur <> w.start),
done AS (SELECT start, path FROM walk WHERE cur IS NULL)
SELECT m.member_id, d.path, CAST(len(d.path) AS INTEGER) AS depth FROM members m LEFT JOIN done d ON d.start = m.member_id
