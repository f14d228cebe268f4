WITH copies AS (
    SELECT curve_id, curve_date, maturity_months, count(*) AS n FROM yield_history WHERE end_at IS NULL GROUP BY ALL
)
SELECT curve_id,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    max(curve_date) AS latest_curve_date,
    count(*) FILTER (n > 1) AS duplicate_keys,
    (DATE '2025-01-17' - latest_curve_date)::INT AS age_days,
    row_count > 0 AS not_empty,
    duplicate_keys = 0 AS unique_keys,
    coalesce(age_days <= 7, false) AS fresh_data,
    not_empty AND unique_keys AND fresh_data AS healthy
FROM (SELECT curve_id FROM yield_history UNION SELECT curve_id FROM job_runs)
LEFT JOIN copies USING (curve_id)
GROUP BY curve_id
