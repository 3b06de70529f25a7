WITH t AS (SELECT period, payee_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM payouts
  WHERE code IN ('POUT1', 'POUT2', 'POUT3') AND amount IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY period ORDER BY total DESC) AS INTEGER) AS rnk FROM t)
SELECT period, payee_id, total, rnk AS rank FROM r WHERE rnk <= 10
