WITH pairs AS (
    SELECT curve_id, curve_date AS previous_date, lead(curve_date) OVER (PARTITION BY curve_id ORDER BY curve_date) AS next_date
    FROM (SELECT DISTINCT curve_id, curve_date FROM yield_history WHERE end_at IS NULL)
),
skipped AS (SELECT *, previous_date + unnest(range(1, next_date - previous_date))::INT AS day FROM pairs)
SELECT curve_id, previous_date, next_date, min(day) AS first_missing_date, max(day) AS last_missing_date, count(*) AS missing_days
FROM skipped
WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
GROUP BY ALL
