current_yields AS (
    SELECT curve_id, curve_date, maturity_months, max(yield_pct) AS yield_pct
    FROM yield_history
    WHERE end_at IS NULL
    GROUP BY ALL
)
