WITH pairs AS (
    SELECT *, lag(later) OVER (PARTITION BY curve_id ORDER BY curve_date) AS earlier
    FROM (
        SELECT curve_id, curve_date, first(yield_pct ORDER BY start_at, yield_pct DESC) AS later
        FROM yield_history WHERE maturity_months = 120 GROUP BY ALL
    )
    QUALIFY earlier IS NOT NULL
)
SELECT d.curve_id, d.curve_date, count(*) AS training_pairs, d.earlier AS naive_pct,
    round(CASE WHEN min(p.earlier) = max(p.earlier) THEN d.earlier
        ELSE regr_intercept(p.later, p.earlier) + regr_slope(p.later, p.earlier) * d.earlier
    END, 8) AS forecast_pct,
    d.later AS actual_pct
FROM pairs d JOIN pairs p ON p.curve_id = d.curve_id AND p.curve_date < d.curve_date
GROUP BY d.curve_id, d.curve_date, d.earlier, d.later
HAVING count(*) >= 20
