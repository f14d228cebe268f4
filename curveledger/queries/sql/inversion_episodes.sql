WITH ${spreads},
dated AS (
    SELECT *, min(curve_date) FILTER (spread >= 0) OVER (PARTITION BY curve_id ORDER BY curve_date DESC) AS recovered_date
    FROM spreads
)
SELECT curve_id, min(curve_date) AS start_date, max(curve_date) AS end_date, count(*) AS inverted_dates,
    min(spread) AS deepest_spread, first(curve_date ORDER BY spread, curve_date) AS deepest_date,
    avg(spread) AS mean_spread, recovered_date
FROM dated
WHERE spread < 0
GROUP BY curve_id, recovered_date
