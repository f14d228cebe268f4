WITH ${moves},
smoothed AS (
    SELECT curve_id, curve_date, maturity_months, yield_change, sqrt(list_reduce(
        list(yield_change * yield_change) OVER (PARTITION BY curve_id, maturity_months ORDER BY curve_date),
        lambda variance, square: 0.94 * variance + 0.06 * square
    )) AS volatility
    FROM moves
)
SELECT *, yield_change / nullif(lag(volatility) OVER (PARTITION BY curve_id, maturity_months ORDER BY curve_date), 0) AS shock
FROM smoothed
