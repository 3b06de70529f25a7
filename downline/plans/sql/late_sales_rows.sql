WITH c AS (SELECT period, CAST(end_date + process_gap_days + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff FROM calendar)
SELECT s.period, s.member_id, s.group_id, s.loaded_at,
  CAST((epoch_us(s.loaded_at) - epoch_us(c.cutoff)) // 86400000000 AS INTEGER) AS days_late
FROM sales_history s JOIN c USING (period) WHERE s.loaded_at >= c.cutoff
