WITH RECURSIVE state AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS place
    FROM placement_changes c, calendar k
    WHERE k.period = 202213 AND c.changed_at < CAST(k.end_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') WHERE place = 1),
p AS (SELECT m.member_id AS id, k.member_id AS parent FROM state m JOIN state k ON k.member_id = m.upline_id),
above AS (SELECT id AS d, parent AS a FROM p UNION SELECT x.d, p.parent FROM above x JOIN p ON p.id = x.a),
looped AS (SELECT DISTINCT x.d FROM above x JOIN above y ON y.d = x.a AND y.a = x.a),
node AS (SELECT member_id, paid_level FROM state WHERE terminated = 0 AND member_id <> 1 AND member_id NOT IN (SELECT d FROM looped)),
pairs AS (SELECT x.a, x.d, n.paid_level FROM above x JOIN node n ON n.member_id = x.a JOIN node m ON m.member_id = x.d),
cut AS (SELECT DISTINCT q.a, q.d FROM pairs q JOIN pairs b ON b.a = q.a JOIN node n ON n.member_id = b.d AND n.paid_level >= q.paid_level
        WHERE b.d = q.d OR EXISTS (SELECT 1 FROM above z WHERE z.d = q.d AND z.a = b.d))
SELECT a AS member_id, d AS child_id FROM pairs q WHERE NOT EXISTS (SELECT 1 FROM cut c WHERE c.a = q.a AND c.d = q.d)
