SELECT curve_id, curve_date, count(*)::INT AS point_count,
    list(maturity_months ORDER BY maturity_months, maturity_label, yield_pct) AS maturities,
    list(maturity_label ORDER BY maturity_months, maturity_label, yield_pct) AS labels,
    list(yield_pct ORDER BY maturity_months, maturity_label, yield_pct) AS yields
FROM yield_history
WHERE end_at IS NULL
GROUP BY ALL
