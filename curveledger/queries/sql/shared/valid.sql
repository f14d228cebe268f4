valid AS (
    SELECT * FROM yield_observations
    WHERE curve_date IS NOT NULL AND maturity_months IS NOT NULL AND isfinite(yield_pct) AND yield_pct BETWEEN -2 AND 25
)
