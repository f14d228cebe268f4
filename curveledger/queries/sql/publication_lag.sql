WITH lags AS (
    SELECT curve_id, curve_date, (epoch_us(min(start_at)) - epoch_us(curve_date::TIMESTAMP)) / 3.6e9 AS hours
    FROM yield_history
    GROUP BY curve_id, curve_date, maturity_months
)
SELECT curve_id, date_trunc('month', curve_date)::DATE AS month_start, count(*) AS published_values,
    count(*) FILTER (hours > 168) AS late_values, quantile_cont(hours, 0.5) AS median_lag_hours,
    quantile_cont(hours, 0.95) AS p95_lag_hours, max(hours) AS max_lag_hours
FROM lags
GROUP BY ALL
