WITH RECURSIVE p AS (SELECT m.member_id AS id, k.member_id AS parent FROM members m
          LEFT JOIN members k ON k.member_id = m.sponsor_id),
above AS (SELECT id, parent AS up FROM p WHERE parent IS NOT NULL
          UNION SELECT a.id, p.parent FROM above a JOIN p ON p.id = a.up WHERE p.parent IS NOT NULL),
looped AS (SELECT id FROM above WHERE id = up),
x AS (SELECT * FROM above WHERE id NOT IN (SELECT id FROM looped) AND up NOT IN (SELECT id FROM looped))
SELECT x.up AS member_id, count(*) AS total, count(*) FILTER (WHERE m.terminated = 0) AS live,
  count(*) FILTER (WHERE m.sponsor_id = x.up) AS direct
FROM x JOIN members m ON m.member_id = x.id GROUP BY x.up
