WITH n AS (SELECT count(*) AS n FROM payouts),
p AS (SELECT payee_id, count(*) AS lines FROM payouts GROUP BY payee_id)
SELECT payee_id, lines, lines / n AS share FROM p, n WHERE lines >= 0.01 * n
