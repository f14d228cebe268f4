WITH paired AS (
    SELECT *, lead(start_at) OVER in_order AS next_start, lead(yield_pct) OVER in_order AS next_yield
    FROM yield_history
    WINDOW in_order AS (PARTITION BY curve_id, curve_date, maturity_months ORDER BY start_at, end_at NULLS LAST, yield_pct)
),
counted AS (
    SELECT curve_id, curve_date, maturity_months,
        if(count(*) - count(end_at) > 1, count(*) - count(end_at), 0) AS several_open,
        (count(*) = count(end_at))::BIGINT AS none_open,
        count(*) FILTER (end_at <= start_at) AS empty_interval,
        count(*) FILTER (next_start IS NOT NULL AND (end_at IS NULL OR end_at > next_start)) AS overlap,
        count(*) FILTER (end_at < next_start) AS gap,
        count(*) FILTER (yield_pct = next_yield) AS unchanged_value
    FROM paired
    GROUP BY ALL
)
SELECT * FROM counted UNPIVOT (occurrences FOR defect IN (several_open, none_open, empty_interval, overlap, gap, unchanged_value))
WHERE occurrences > 0
