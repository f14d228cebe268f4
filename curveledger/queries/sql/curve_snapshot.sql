SELECT curve_id, curve_date, maturity_months, maturity_label, yield_pct
FROM yield_history
WHERE end_at IS NULL
QUALIFY curve_date = max(curve_date) OVER (PARTITION BY curve_id)
