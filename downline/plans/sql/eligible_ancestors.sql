WITH elig AS (SELECT DISTINCT member_id FROM performance WHERE state = 1
         AND member_id IN (SELECT member_id FROM performance WHERE prev_level > 1)) SELECT member_id FROM elig
