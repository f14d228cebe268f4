WITH legs AS (
    SELECT curve_id, curve_date, maturity_months, first(yield_pct ORDER BY start_at, yield_pct DESC) AS first_pct,
        max(yield_pct) FILTER (end_at IS NULL) AS current_pct
    FROM yield_history
    GROUP BY ALL
),
shapes AS (
    SELECT curve_id, curve_date,
        round(ten.first_pct - two.first_pct, 4) AS first_spread,
        round(ten.current_pct - two.current_pct, 4) AS current_spread,
        CASE WHEN first_spread < 0 THEN 'inverted' WHEN first_spread < 0.1 THEN 'flat' ELSE 'normal' END AS first_shape,
        CASE WHEN current_spread < 0 THEN 'inverted' WHEN current_spread < 0.1 THEN 'flat' ELSE 'normal' END AS current_shape
    FROM legs ten JOIN legs two USING (curve_id, curve_date)
    WHERE ten.maturity_months = 120 AND two.maturity_months = 24
)
SELECT *, first_shape = 'inverted' OR current_shape = 'inverted' AS signal_flipped
FROM shapes
WHERE current_spread IS NOT NULL AND first_shape <> current_shape
