WITH ${landed}, ${file_cells}, ${typed}, ${newest}, ${metrics},
counts AS (
    SELECT curve_id,
        (SELECT count(*) FROM files WHERE curve_id = c.curve_id) AS files_landed,
        (SELECT count(DISTINCT source_file) FROM typed WHERE curve_id = c.curve_id AND file_failed) AS failed_files,
        (SELECT count(*) FROM typed
         WHERE curve_id = c.curve_id AND NOT file_failed AND NOT coalesce(yield_pct BETWEEN -2 AND 25, false)) AS dropped_records,
        (SELECT count(*) FROM metrics WHERE curve_id = c.curve_id AND spread_10y_2y IS NULL) AS warned_dates,
        (SELECT count(*) FROM known WHERE curve_id = c.curve_id) AS current_rows,
        (SELECT max(curve_date) FROM known WHERE curve_id = c.curve_id) AS latest_curve_date
    FROM (SELECT DISTINCT curve_id FROM job_runs) c
)
SELECT *,
    CASE WHEN failed_files = 0 AND latest_curve_date >= DATE '2025-02-08' THEN 'COMPLETED' ELSE 'FAILED' END AS state,
    CASE WHEN state = 'COMPLETED' AND dropped_records + warned_dates = 0 THEN 'HEALTHY' ELSE 'ATTENTION NEEDED' END AS status
FROM counts
