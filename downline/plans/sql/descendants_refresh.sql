WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date),
cand AS (SELECT DISTINCT group_id AS member_id, member_id AS child_id FROM members, cur
         WHERE terminated = 0 AND sponsor_id <> 0 AND period = cur.current_period)
SELECT member_id, child_id, generation, state FROM descendants
UNION ALL
SELECT c.member_id, c.child_id, 0, 1 FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM descendants t WHERE t.state = 1
                  AND t.member_id IS NOT DISTINCT FROM c.member_id AND t.child_id IS NOT DISTINCT FROM c.child_id)
