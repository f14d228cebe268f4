WITH steps AS (
    SELECT *, yield_pct <> lag(yield_pct) OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY start_at) AS revises
    FROM (SELECT curve_id, curve_date, maturity_months, start_at, max(yield_pct) AS yield_pct FROM yield_history GROUP BY ALL)
),
outcomes AS (
    SELECT curve_id, curve_date, maturity_months, count(*) FILTER (revises) AS changes,
        abs(arg_max(yield_pct, start_at) - arg_min(yield_pct, start_at)) AS net,
        (epoch_us(min(start_at) FILTER (revises)) - epoch_us(min(start_at))) / 3.6e9 AS hours
    FROM steps
    GROUP BY ALL
)
SELECT curve_id, maturity_months, count(*) AS dates, count(*) FILTER (changes > 0) AS revised_dates,
    sum(changes)::BIGINT AS revisions, count(*) FILTER (changes > 0 AND net = 0) AS reverted_dates,
    avg(net) FILTER (changes > 0) AS mean_abs_revision, max(net) FILTER (changes > 0) AS max_abs_revision,
    median(hours) AS median_hours_to_revision
FROM outcomes
GROUP BY ALL
