WITH RECURSIVE line AS (
  SELECT line_id, period, payee_id, source_id, CAST(right(code, 1) AS INTEGER) AS generation
  FROM payouts JOIN calendar USING (period) WHERE code IN ('POUT1', 'POUT2', 'POUT3')),
state AS (
  SELECT * FROM (SELECT k.period, c.*, row_number() OVER (PARTITION BY k.period, member_id ORDER BY changed_at DESC, change_id DESC) AS place
    FROM placement_changes c JOIN calendar k ON c.changed_at < CAST(k.end_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') WHERE place = 1),
parent AS (SELECT m.period, m.member_id, k.member_id AS upline FROM state m JOIN state k ON k.period = m.period AND k.member_id = m.upline_id AND m.upline_id <> 0),
walk AS (
  SELECT DISTINCT l.period, l.source_id, s.member_id AS at, [s.member_id] AS path
  FROM line l JOIN state s ON s.period = l.period AND s.member_id = l.source_id
  UNION ALL
  SELECT w.period, w.source_id, p.upline, list_append(w.path, p.upline)
  FROM walk w JOIN parent p ON p.period = w.period AND p.member_id = w.at WHERE NOT list_contains(w.path, p.upline)),
found AS (SELECT l.line_id, l.generation, CAST(len(w.path) - 1 AS INTEGER) AS levels
  FROM line l LEFT JOIN walk w ON w.period = l.period AND w.source_id = l.source_id AND w.at = l.payee_id)
SELECT line_id, generation, levels, CASE WHEN levels IS NULL THEN 'not_above' WHEN levels = generation THEN 'match'
  WHEN levels > generation THEN 'deeper' ELSE 'shallower' END AS status FROM found
