SELECT c.period, count(m.member_id) AS joined,
  count(m.member_id) FILTER (WHERE m.terminated = 0) AS live,
  count(m.member_id) FILTER (WHERE m.tree_hi > 0) AS placed,
  count(m.member_id) FILTER (WHERE m.sponsor_id <> 0) AS sponsored
FROM calendar c LEFT JOIN members m ON m.joined_at BETWEEN c.start_date AND c.end_date GROUP BY c.period
