WITH ${current_yields},
reached AS (
    SELECT *, quoted + unnest(range(8))::INT AS day
    FROM (
        SELECT curve_id, maturity_months, yield_pct AS value, curve_date AS quoted,
            max(curve_date) OVER (PARTITION BY curve_id) AS curve_end
        FROM current_yields
    )
)
SELECT curve_id, day AS curve_date, maturity_months, arg_max(value, quoted) AS yield_pct, max(quoted) AS quoted_date,
    max(quoted) < day AS carried
FROM reached
WHERE day <= curve_end AND isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
GROUP BY curve_id, day, maturity_months
