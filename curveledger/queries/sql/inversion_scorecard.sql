WITH ${current_days},
signals AS (
    SELECT curve_id, curve_date, '10y_2y' AS signal, round(y_10y - y_2y, 4) AS spread FROM current_days
    UNION ALL
    SELECT curve_id, curve_date, '10y_3m', round(y_10y - y_3m, 4) FROM current_days
),
months AS (
    SELECT curve_id, signal, date_trunc('month', curve_date)::DATE AS month_start, avg((spread < 0)::INT) > 0.5 AS warns
    FROM signals
    WHERE spread IS NOT NULL
    GROUP BY ALL
)
SELECT curve_id, signal,
    count(*) FILTER (warns AND recession_ahead = 1) AS hits,
    count(*) FILTER (warns AND recession_ahead = 0) AS false_alarms,
    count(*) FILTER (NOT warns AND recession_ahead = 1) AS misses,
    count(*) FILTER (NOT warns AND recession_ahead = 0) AS quiet_months,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(false_alarms + quiet_months, 0) AS false_alarm_rate
FROM months JOIN recession_labels USING (curve_id, month_start)
WHERE recession_ahead IN (0, 1)
GROUP BY curve_id, signal
