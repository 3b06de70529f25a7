WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
d AS (SELECT DISTINCT joined_at FROM members WHERE joined_at IS NOT NULL)
SELECT d.joined_at, cal.period, cal.previous_period FROM d LEFT JOIN cal ON d.joined_at BETWEEN cal.start_date AND cal.end_date
