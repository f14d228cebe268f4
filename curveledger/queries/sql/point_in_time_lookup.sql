SELECT request_id,
    max(yield_pct) FILTER (start_at <= known_at AND (end_at IS NULL OR end_at > known_at)) AS known_yield_pct,
    max(yield_pct) FILTER (end_at IS NULL) AS current_yield_pct,
    round(current_yield_pct - known_yield_pct, 4) AS revision
FROM asof_requests LEFT JOIN yield_history USING (curve_id, curve_date, maturity_months)
GROUP BY request_id
