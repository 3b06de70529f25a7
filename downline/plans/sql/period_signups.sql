WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS previous_period FROM calendar),
cur AS (SELECT period AS current_period, previous_period AS last_period FROM cal
        WHERE DATE '2023-12-20' BETWEEN start_date AND end_date)
SELECT group_id AS member_id, member_id AS child_id FROM members, cur
WHERE terminated = 0 AND sponsor_id <> 0 AND period = cur.current_period
