SELECT curve_id, curve_date, maturity_months, maturity_label, yield_pct, start_at
FROM yield_history
WHERE start_at <= TIMESTAMPTZ '2024-12-18 00:00:00+00' AND (end_at IS NULL OR end_at > TIMESTAMPTZ '2024-12-18 00:00:00+00')
