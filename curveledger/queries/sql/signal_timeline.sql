WITH legs AS (SELECT * FROM yield_history WHERE maturity_months IN (24, 120)),
moments AS (
    SELECT curve_id, start_at AS moment FROM legs
    UNION
    SELECT curve_id, end_at FROM legs WHERE end_at IS NOT NULL
),
newest AS (
    SELECT curve_id, moment, max(curve_date) AS signal_date, arg_max(spread, curve_date) AS spread_10y_2y
    FROM (
        SELECT curve_id, moment, curve_date,
            round(max(yield_pct) FILTER (maturity_months = 120) - max(yield_pct) FILTER (maturity_months = 24), 4) AS spread
        FROM moments JOIN legs USING (curve_id)
        WHERE start_at <= moment AND (end_at IS NULL OR end_at > moment)
        GROUP BY ALL
    )
    WHERE spread IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM (SELECT *, ${curve_shape} AS curve_shape FROM moments LEFT JOIN newest USING (curve_id, moment))
    QUALIFY curve_shape IS DISTINCT FROM lag(curve_shape) OVER (PARTITION BY curve_id ORDER BY moment)
)
SELECT curve_id, moment AS start_at, lead(moment) OVER (PARTITION BY curve_id ORDER BY moment) AS end_at,
    curve_shape, signal_date, spread_10y_2y
FROM changes
QUALIFY curve_shape IS NOT NULL
