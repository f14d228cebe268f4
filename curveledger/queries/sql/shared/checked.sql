checked AS (
    SELECT *,
        curve_date IS NULL AS bad_date,
        maturity_months IS NULL AS bad_maturity,
        NOT coalesce(isfinite(yield_pct) AND yield_pct BETWEEN -2 AND 25, false) AS bad_yield
    FROM yield_observations
)
