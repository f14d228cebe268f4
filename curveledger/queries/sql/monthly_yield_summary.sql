WITH ${current_yields},
months AS (
    SELECT curve_id, maturity_months, date_trunc('month', curve_date)::DATE AS month_start, count(*) AS quoted_dates,
        arg_min(yield_pct, curve_date) AS open_pct, arg_max(yield_pct, curve_date) AS close_pct,
        min(yield_pct) AS low_pct, max(yield_pct) AS high_pct, round(avg(yield_pct), 8) AS mean_pct
    FROM current_yields
    GROUP BY ALL
)
SELECT m.*, round(m.close_pct - p.close_pct, 4) AS close_change
FROM months m LEFT JOIN months p
    ON p.curve_id = m.curve_id AND p.maturity_months = m.maturity_months AND p.month_start + INTERVAL 1 MONTH = m.month_start
