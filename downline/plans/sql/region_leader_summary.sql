SELECT region_id, count(*) AS members, count(*) FILTER (WHERE level >= 2) AS leaders,
  count(*) FILTER (WHERE personal_sales <> 0) AS active,
  CAST(coalesce(sum(personal_sales), 0) AS DECIMAL(18,2)) AS sales
FROM members WHERE terminated = 0 GROUP BY region_id
