WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date)
SELECT payee_id AS member_id, source_id AS child_id, CAST(right(code, 1) AS INTEGER) AS generation
FROM payouts, cur WHERE period = cur.last_period AND code IN ('POUT1', 'POUT2', 'POUT3')
