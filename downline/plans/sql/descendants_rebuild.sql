WITH nodes AS (SELECT * FROM performance WHERE state = 1), elig AS (SELECT DISTINCT member_id FROM performance WHERE state = 1
         AND member_id IN (SELECT member_id FROM performance WHERE prev_level > 1)), cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date), lab AS (SELECT payee_id, source_id, max(CAST(right(code, 1) AS INTEGER)) AS g FROM payouts, cur
        WHERE period = cur.last_period AND code IN ('POUT1', 'POUT2', 'POUT3') GROUP BY ALL), dp AS (SELECT DISTINCT a.member_id, d.member_id AS child_id FROM nodes a JOIN nodes d
  ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND a.member_id <> d.member_id
  WHERE a.member_id IN (SELECT member_id FROM elig)),
aged AS (SELECT * REPLACE (CASE WHEN state = 1 THEN 2 ELSE 1 END AS state) FROM descendants WHERE state IS NULL OR state = 1 OR state < 0 UNION ALL SELECT member_id, child_id, 0, 1 FROM dp)
SELECT a.member_id, a.child_id, CASE WHEN a.state = 1 THEN coalesce(lab.g, a.generation) ELSE a.generation END AS generation, a.state
FROM aged a LEFT JOIN lab ON lab.payee_id = a.member_id AND lab.source_id = a.child_id
