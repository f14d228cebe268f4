WITH moments AS (
    SELECT moment AT TIME ZONE 'UTC' AS known_at
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS months(moment)
),
spreads AS (
    SELECT curve_id, known_at, curve_date,
        round(max(yield_pct) FILTER (maturity_months = 120) - max(yield_pct) FILTER (maturity_months = 24), 4) AS spread
    FROM yield_history JOIN moments ON start_at <= known_at AND (end_at IS NULL OR end_at > known_at)
    GROUP BY ALL
    HAVING spread IS NOT NULL
)
SELECT curve_id, known_at, count(*) AS known_dates, count(*) FILTER (spread < 0) AS inverted_dates,
    max(curve_date) AS signal_date, arg_max(spread, curve_date) AS spread_10y_2y,
    count(*) FILTER (inverted_since) AS inverted_run
FROM (SELECT *, bool_and(spread < 0) OVER (PARTITION BY curve_id, known_at ORDER BY curve_date DESC) AS inverted_since FROM spreads)
GROUP BY ALL
