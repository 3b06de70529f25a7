WITH cal AS (SELECT *, lag(period) OVER (ORDER BY start_date, period) AS last_period FROM calendar),
cur AS (SELECT last_period FROM cal WHERE DATE '2023-12-20' BETWEEN start_date AND end_date)
SELECT m.member_id,
  (SELECT count(DISTINCT child_id) FROM family t WHERE t.state = 1 AND t.member_id = m.member_id) AS family_size,
  (SELECT count(DISTINCT child_id) FROM descendants t WHERE t.state = 1 AND t.member_id = m.member_id AND generation = 1) AS generation_1,
  (SELECT count(DISTINCT child_id) FROM descendants t WHERE t.state = 1 AND t.member_id = m.member_id AND generation = 2) AS generation_2,
  (SELECT count(DISTINCT child_id) FROM descendants t WHERE t.state = 1 AND t.member_id = m.member_id AND generation = 3) AS generation_3,
  (SELECT count(DISTINCT child_id) FROM recruits t WHERE t.state = 1 AND t.member_id = m.member_id) AS recruits,
  (SELECT count(DISTINCT child_id) FROM group_members t WHERE t.state = 1 AND t.member_id = m.member_id) AS group_size,
  CAST(coalesce((SELECT sum(amount) FROM payouts t, cur WHERE t.period = cur.last_period AND t.payee_id = m.member_id
                 AND code IN ('POUT1', 'POUT2', 'POUT3')), 0) AS DECIMAL(18,2)) AS payout
FROM (SELECT DISTINCT member_id FROM performance WHERE state = 1 AND level >= 2) m
