WITH c AS (SELECT DISTINCT member_id, child_id FROM family WHERE state = 1),
r AS (SELECT DISTINCT member_id, child_id FROM family WHERE state = 2)
SELECT member_id, child_id, 'added' AS change FROM (SELECT * FROM c EXCEPT SELECT * FROM r)
UNION ALL
SELECT member_id, child_id, 'removed' FROM (SELECT * FROM r EXCEPT SELECT * FROM c)
