WITH c AS (SELECT *, end_date - 6 AS risk_start, end_date + process_gap_days AS risk_end FROM calendar)
SELECT period, risk_start, risk_end, DATE '2023-12-20' BETWEEN start_date AND end_date AS is_current,
  DATE '2023-12-20' BETWEEN risk_start AND risk_end AS risk_date FROM c
