SELECT line_id, original_id FROM (SELECT line_id, min(line_id) OVER (
  PARTITION BY period, code, payee_id, source_id, amount) AS original_id FROM payouts) WHERE line_id > original_id
