WITH ${current_yields}
SELECT *, count(*) OVER one_month AS dates_30d, round(avg(yield_pct) OVER one_month, 8) AS mean_30d,
    round(stddev_samp(yield_pct) OVER one_month, 8) AS stddev_30d,
    min(yield_pct) OVER one_year AS low_365d, max(yield_pct) OVER one_year AS high_365d
FROM current_yields
WINDOW one_month AS (PARTITION BY curve_id, maturity_months ORDER BY curve_date RANGE INTERVAL 29 DAYS PRECEDING),
    one_year AS (PARTITION BY curve_id, maturity_months ORDER BY curve_date RANGE INTERVAL 364 DAYS PRECEDING)
