WITH r AS (
  SELECT member_id, 'upline' AS reference, upline_id AS referenced_id FROM members
  UNION ALL SELECT member_id, 'sponsor', sponsor_id FROM members
  UNION ALL SELECT member_id, 'group', group_id FROM members)
SELECT * FROM r WHERE referenced_id IS NOT NULL AND referenced_id <> 0
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = r.referenced_id)
