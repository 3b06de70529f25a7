SELECT d.day::DATE AS day, c.period AS year_period, (c.period % 100)::INT AS period_number,
  ((d.day::DATE - c.start_date) // 7 + 1)::INT AS current_week, c.start_date, c.end_date, c.week_count, c.process_gap_days
FROM calendar c, generate_series(c.start_date, c.end_date, INTERVAL 1 DAY) d(day)
