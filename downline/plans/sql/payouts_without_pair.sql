WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date),
l AS (SELECT payee_id, source_id, CAST(right(code, 1) AS INTEGER) AS generation, count(*) AS lines
      FROM payouts, cur WHERE period = cur.last_period AND code IN ('POUT1', 'POUT2', 'POUT3') GROUP BY ALL)
SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM descendants d WHERE d.state = 1
  AND d.member_id = l.payee_id AND d.child_id = l.source_id)
