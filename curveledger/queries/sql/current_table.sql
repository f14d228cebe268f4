SELECT curve_id, curve_date, maturity_months, maturity_label, yield_pct, source_file, start_at
FROM yield_history
WHERE end_at IS NULL
