SELECT code, count(*) AS rows,
  CASE code WHEN 'POUT1' THEN 1 WHEN 'POUT2' THEN 2 WHEN 'POUT3' THEN 3 END AS generation,
  CASE upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) WHEN 'POUT1' THEN 1 WHEN 'POUT2' THEN 2 WHEN 'POUT3' THEN 3 END AS near_generation
FROM payouts GROUP BY code
