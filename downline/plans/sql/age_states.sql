SELECT * REPLACE (CASE WHEN state >= 1 THEN state + 1 ELSE 1 END AS state) FROM recruits
