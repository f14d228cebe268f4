WITH known AS (SELECT * FROM yield_history WHERE end_at IS NULL), ${metrics}
SELECT *, y_10y IS NOT NULL AND y_2y IS NOT NULL AS has_10y_and_2y FROM metrics
