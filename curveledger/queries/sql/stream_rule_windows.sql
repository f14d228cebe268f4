WITH ${checked},
windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(file_modified_at) / 21600e6) - unnest(range(4))) * 21600) AS window_start
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM checked)
)
SELECT curve_id, window_start, count(*) AS observations, count(*) FILTER (bad_date) AS bad_dates,
    count(*) FILTER (bad_maturity) AS unknown_maturities, count(*) FILTER (bad_yield) AS bad_yields,
    count(*) FILTER (bad_date OR bad_maturity OR bad_yield) / count(*) AS violation_rate
FROM windowed
GROUP BY ALL
