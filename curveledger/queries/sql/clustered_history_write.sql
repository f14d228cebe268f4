SELECT date_trunc('month', curve_date)::DATE AS month_start, maturity_months,
    count(*) AS versions, count(*) FILTER (end_at IS NULL) AS open_versions, count(DISTINCT curve_id) AS curves,
    min(yield_pct) AS min_yield_pct, max(yield_pct) AS max_yield_pct
FROM yield_history
GROUP BY ALL
