SELECT p.line_id, CASE
  WHEN NOT EXISTS (SELECT 1 FROM calendar c WHERE c.period = p.period) THEN 'unknown_period'
  WHEN p.amount IS NULL THEN 'null_amount'
  WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = p.payee_id) THEN 'unknown_payee'
  WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = p.source_id) THEN 'unknown_source'
  WHEN p.code NOT IN ('POUT1', 'POUT2', 'POUT3', 'BONUS_START', 'ADJ', 'REFUND', 'CAR_BONUS') THEN 'bad_code'
  ELSE 'ok' END AS reason
FROM payouts p
