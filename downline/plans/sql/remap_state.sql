SELECT * REPLACE (CASE WHEN state = 1 THEN 2 WHEN state = 0 THEN 1 ELSE state END AS state) FROM performance
