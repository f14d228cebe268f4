comparison_dates AS (
    SELECT curve_id, latest_date, max(curve_date) FILTER (curve_date <= latest_date - 30) AS comparison_date
    FROM (SELECT *, max(curve_date) OVER (PARTITION BY curve_id) AS latest_date FROM yield_history WHERE end_at IS NULL)
    GROUP BY ALL
)
