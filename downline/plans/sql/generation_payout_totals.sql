SELECT payee_id, period, CAST(right(code, 1) AS INTEGER) AS generation, count(*) AS lines,
  CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(DISTINCT source_id) AS sources
FROM payouts WHERE code IN ('POUT1', 'POUT2', 'POUT3') GROUP BY ALL
