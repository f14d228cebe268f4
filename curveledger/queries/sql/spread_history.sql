WITH legs AS (SELECT * FROM yield_history WHERE maturity_months IN (24, 120)),
moments AS (
    SELECT curve_id, curve_date, start_at AS moment FROM legs
    UNION
    SELECT curve_id, curve_date, end_at FROM legs WHERE end_at IS NOT NULL
),
spreads AS (
    SELECT curve_id, curve_date, moment,
        round(max(known) FILTER (maturity_months = 120) - max(known) FILTER (maturity_months = 24), 4) AS spread_10y_2y
    FROM (
        SELECT *, CASE WHEN start_at <= moment AND (end_at IS NULL OR end_at > moment) THEN yield_pct END AS known
        FROM moments JOIN legs USING (curve_id, curve_date)
    )
    GROUP BY ALL
),
changes AS (
    SELECT * FROM spreads
    QUALIFY spread_10y_2y IS DISTINCT FROM lag(spread_10y_2y) OVER (PARTITION BY curve_id, curve_date ORDER BY moment)
)
SELECT curve_id, curve_date, moment AS start_at,
    lead(moment) OVER (PARTITION BY curve_id, curve_date ORDER BY moment) AS end_at,
    spread_10y_2y, ${curve_shape} AS curve_shape
FROM changes
QUALIFY spread_10y_2y IS NOT NULL
