SELECT curve_id, sum(n)::BIGINT AS row_count, max(curve_date) AS latest_curve_date, count(*) FILTER (n > 1) AS duplicate_keys,
    (DATE '2025-01-17' - max(curve_date))::INT AS age_days
FROM (SELECT curve_id, curve_date, maturity_months, count(*) AS n FROM yield_history WHERE end_at IS NULL GROUP BY ALL)
GROUP BY curve_id
