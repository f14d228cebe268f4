WITH ${current_yields},
bounds AS (
    SELECT curve_id, curve_date, point,
        max(maturity_months) FILTER (maturity_months <= point) AS lower_months,
        min(maturity_months) FILTER (maturity_months >= point) AS upper_months,
        arg_max(yield_pct, maturity_months) FILTER (maturity_months <= point) AS lower_pct,
        arg_min(yield_pct, maturity_months) FILTER (maturity_months >= point) AS upper_pct
    FROM (SELECT *, unnest([1, 3, 6, 9, 12, 24, 36, 48, 60, 84, 120, 180, 240, 360])::DOUBLE AS point FROM current_yields)
    GROUP BY ALL
)
SELECT curve_id, curve_date, point AS maturity_months,
    round(lower_pct + coalesce((upper_pct - lower_pct) * (point - lower_months) / nullif(upper_months - lower_months, 0), 0), 8)
        AS yield_pct,
    lower_months, upper_months
FROM bounds
WHERE lower_months IS NOT NULL AND upper_months IS NOT NULL
