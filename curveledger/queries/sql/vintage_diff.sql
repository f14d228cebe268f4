WITH vintages AS (
    SELECT curve_id, curve_date, maturity_months,
        max(yield_pct) FILTER (start_at <= old_moment AND (end_at IS NULL OR end_at > old_moment)) AS old_yield_pct,
        max(yield_pct) FILTER (start_at <= new_moment AND (end_at IS NULL OR end_at > new_moment)) AS new_yield_pct
    FROM (
        SELECT *, TIMESTAMPTZ '2024-12-18 00:00:00+00' AS old_moment, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS new_moment
        FROM yield_history
    )
    GROUP BY ALL
)
SELECT *,
    CASE WHEN old_yield_pct IS NULL THEN 'added' WHEN new_yield_pct IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
    round(new_yield_pct - old_yield_pct, 4) AS revision
FROM vintages
WHERE old_yield_pct IS DISTINCT FROM new_yield_pct
