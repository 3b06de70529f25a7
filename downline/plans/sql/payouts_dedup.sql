SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY period, code, payee_id, source_id, amount ORDER BY line_id) AS rn FROM payouts) WHERE rn = 1
