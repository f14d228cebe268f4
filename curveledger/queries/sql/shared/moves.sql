${current_yields},
moves AS (
    SELECT *, lag(curve_date) OVER series AS previous_date, round(yield_pct - lag(yield_pct) OVER series, 4) AS yield_change
    FROM current_yields
    WINDOW series AS (PARTITION BY curve_id, maturity_months ORDER BY curve_date)
    QUALIFY previous_date IS NOT NULL
)
