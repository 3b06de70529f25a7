SELECT line_id, clean_code,
  CASE clean_code WHEN 'POUT1' THEN 1 WHEN 'POUT2' THEN 2 WHEN 'POUT3' THEN 3 ELSE 0 END AS generation,
  clean_code IS DISTINCT FROM code AS changed
FROM (SELECT line_id, code, upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS clean_code FROM payouts)
