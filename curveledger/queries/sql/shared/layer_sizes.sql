-- Each curve's layers when the rows in `evidence` are loaded. It is a whole statement but for its start.
${versions}, known AS (FROM versions WHERE end_at IS NULL), ${metrics}
SELECT curve_id,
    (SELECT count(*) FROM versions WHERE curve_id = c.curve_id) AS versions,
    (SELECT count(*) FROM known WHERE curve_id = c.curve_id) AS current_rows,
    (SELECT count(*) FROM metrics WHERE curve_id = c.curve_id) AS metric_rows,
    (SELECT count(*) FROM metrics WHERE curve_id = c.curve_id AND curve_shape = 'inverted') AS inverted_dates,
    (SELECT max(curve_date) FROM known WHERE curve_id = c.curve_id) AS latest_curve_date
FROM (SELECT DISTINCT curve_id FROM raw_yields) c
