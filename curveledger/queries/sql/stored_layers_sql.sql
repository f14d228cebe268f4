WITH known AS (SELECT * FROM yield_history WHERE end_at IS NULL), ${metrics}, ${logged},
curves AS (SELECT curve_id FROM yield_history UNION SELECT curve_id FROM job_runs), ${latest_updates},
signals AS (
    SELECT curve_id, curve_date AS signal_date, spread_10y_2y, curve_shape FROM metrics WHERE spread_10y_2y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY curve_id ORDER BY curve_date DESC) = 1
)
SELECT c.curve_id,
    (SELECT count(*) FROM raw_yields WHERE curve_id = c.curve_id) AS raw_rows,
    (SELECT count(*) FROM yield_history WHERE curve_id = c.curve_id) AS versions,
    (SELECT count(*) FROM known WHERE curve_id = c.curve_id) AS current_rows,
    signal_date, spread_10y_2y, curve_shape,
    EXISTS (FROM known WHERE curve_id = c.curve_id AND curve_date >= DATE '2025-01-10')
        AND (SELECT count(*) = count(DISTINCT (curve_date, maturity_months)) FROM known WHERE curve_id = c.curve_id)
        AS healthy,
    state
FROM latest_updates c LEFT JOIN signals USING (curve_id)
