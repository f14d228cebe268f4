SELECT curve_id, curve_date, maturity_months, count(*) AS copies, count(DISTINCT yield_pct) > 1 AS conflicting
FROM yield_history
WHERE end_at IS NULL
GROUP BY ALL
HAVING copies > 1
