WITH placed AS (SELECT * FROM members WHERE tree_hi > 0),
l AS (SELECT line_id, payee_id, source_id, CAST(right(code, 1) AS INTEGER) AS g FROM payouts WHERE code IN ('POUT1', 'POUT2', 'POUT3')),
x AS (SELECT l.line_id, l.g, CASE WHEN s.tree_pos BETWEEN p.tree_lo AND p.tree_hi
        THEN s.tree_depth - p.tree_depth END AS gap
      FROM l LEFT JOIN placed p ON p.member_id = l.payee_id LEFT JOIN placed s ON s.member_id = l.source_id)
SELECT line_id, g AS generation, gap, CASE WHEN gap IS NULL THEN 'not_above' WHEN gap = g THEN 'match'
  WHEN gap > g THEN 'deeper' ELSE 'shallower' END AS status FROM x
