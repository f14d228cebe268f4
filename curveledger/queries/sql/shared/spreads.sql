${current_days},
spreads AS (
    SELECT curve_id, curve_date, round(y_10y - y_2y, 4) AS spread
    FROM current_days
    WHERE y_10y IS NOT NULL AND y_2y IS NOT NULL
)
