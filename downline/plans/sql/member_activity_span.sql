SELECT member_id, min(period) AS first_period, max(period) AS last_period,
  count(DISTINCT period) AS periods, count(DISTINCT group_id) AS groups FROM sales_history GROUP BY member_id
