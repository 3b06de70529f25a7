WITH c AS (SELECT period, CAST(end_date + process_gap_days + 29 AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff FROM calendar)
SELECT p.period, p.code, count(*) AS lines, CAST(sum(p.amount) AS DECIMAL(18,2)) AS amount
FROM payouts p JOIN c USING (period) WHERE p.posted_at < c.cutoff GROUP BY ALL
