max(yield_pct) FILTER (maturity_months = 3) AS y_3m,
max(yield_pct) FILTER (maturity_months = 24) AS y_2y,
max(yield_pct) FILTER (maturity_months = 120) AS y_10y,
max(yield_pct) FILTER (maturity_months = 360) AS y_30y
