WITH sold AS (SELECT DISTINCT period, group_id, member_id FROM sales_history
              WHERE group_id <> 0 AND period IN (SELECT period FROM calendar)),
steps AS (SELECT c.period, (SELECT arg_max(b.period, b.start_date) FROM calendar b WHERE b.start_date < c.start_date) AS before
          FROM calendar c WHERE c.period IN (SELECT period FROM sold)),
keys AS (SELECT s.period, s.before, x.group_id FROM steps s JOIN sold x ON x.period = s.period
         UNION SELECT s.period, s.before, x.group_id FROM steps s JOIN sold x ON x.period = s.before)
SELECT k.period, k.group_id,
  (SELECT count(n.member_id) FROM sold n WHERE n.period = k.period AND n.group_id = k.group_id) AS active,
  (SELECT count(n.member_id) FROM sold n WHERE n.period = k.period AND n.group_id = k.group_id AND NOT EXISTS
    (SELECT 1 FROM sold b WHERE b.period = k.before AND b.group_id = n.group_id AND b.member_id = n.member_id)) AS gained,
  (SELECT count(b.member_id) FROM sold b WHERE b.period = k.before AND b.group_id = k.group_id AND NOT EXISTS
    (SELECT 1 FROM sold n WHERE n.period = k.period AND n.group_id = b.group_id AND n.member_id = b.member_id)) AS lost,
  coalesce((SELECT sum(p.amount) FROM payouts p WHERE p.period = k.period AND p.payee_id = k.group_id
    AND p.code IN ('POUT1', 'POUT2', 'POUT3')), 0)::DECIMAL(18, 2) AS payout
FROM keys k
