WITH ords AS (SELECT period, row_number() OVER (ORDER BY start_date, period) AS o FROM calendar),
a AS (SELECT DISTINCT s.member_id, o.o, o.period FROM sales_history s JOIN ords o USING (period)),
isl AS (SELECT *, o - row_number() OVER (PARTITION BY member_id ORDER BY o) AS grp FROM a),
runs AS (SELECT member_id, count(*) AS len, max(o) AS end_o, arg_max(period, o) AS end_p FROM isl GROUP BY member_id, grp),
best AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY len DESC, end_o DESC) AS rn FROM runs)
SELECT member_id, CAST(len AS INTEGER) AS streak, end_p AS streak_end FROM best WHERE rn = 1
