WITH runs AS (SELECT CAST(end_date + CAST(process_gap_days + 1 AS INTEGER) AS TIMESTAMP) AT TIME ZONE 'UTC' AS run_time, min(period) AS run_period
              FROM calendar GROUP BY 1),
counted AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, code, payee_id, source_id, amount ORDER BY line_id) AS place FROM payouts)
            WHERE place = 1 AND amount IS NOT NULL),
placed AS (SELECT c.*, (SELECT min(run_time) FROM runs WHERE run_time > c.posted_at) AS run_time FROM counted c),
sums AS (SELECT r.run_time, r.run_period, payee_id, count(*) AS lines, coalesce(sum(amount) FILTER (WHERE period = r.run_period), 0) AS earned,
           coalesce(sum(amount) FILTER (WHERE period IS DISTINCT FROM r.run_period), 0) AS corrections
         FROM placed p JOIN runs r ON r.run_time = p.run_time GROUP BY ALL)
SELECT run_period, payee_id, lines, CAST(earned AS DECIMAL(18,2)) AS earned, CAST(corrections AS DECIMAL(18,2)) AS corrections,
  CAST(sum(earned + corrections) OVER (PARTITION BY payee_id ORDER BY run_time) AS DECIMAL(18,2)) AS balance FROM sums
