SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period,
  CAST(end_date - start_date + 1 AS INTEGER) AS days FROM calendar
