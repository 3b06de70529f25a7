SELECT member_id, upline_id, paid_level, terminated, changed_at, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) AS place FROM placement_changes)
WHERE place = 1
