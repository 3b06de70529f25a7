WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) AS place FROM placement_changes),
numbered AS (SELECT *, row_number() OVER w AS n, lag(upline_id) OVER w AS u, lag(paid_level) OVER w AS l, lag(terminated) OVER w AS t
             FROM counted WHERE place = 1 WINDOW w AS (PARTITION BY member_id ORDER BY changed_at)),
begins AS (SELECT * FROM numbered WHERE n = 1 OR upline_id IS DISTINCT FROM u OR paid_level IS DISTINCT FROM l OR terminated IS DISTINCT FROM t)
SELECT member_id, upline_id, paid_level, terminated, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) AS valid_to FROM begins
