WITH ${landed}, ${file_cells}, ${typed},
runs AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn,
        run_id NOT IN (SELECT run_id FROM fetched WHERE failed_year IS NOT NULL) AS completed
    FROM job_runs
),
loaded AS MATERIALIZED (
    SELECT f.source_file,
        (SELECT min(r.turn) FROM runs r WHERE r.completed AND r.curve_id = f.curve_id AND r.turn >= own.turn) AS turn
    FROM files f JOIN runs own USING (run_id)
),
judged AS MATERIALIZED (FROM typed JOIN loaded USING (source_file)),
days AS MATERIALIZED (
    SELECT r.turn, curve_date, list(DISTINCT maturity_months) AS maturities
    FROM valid JOIN loaded USING (source_file) JOIN runs r ON r.curve_id = valid.curve_id AND r.turn >= loaded.turn
    GROUP BY ALL
),
counts AS (
    SELECT run_id, curve_id, completed, (started_at AT TIME ZONE 'UTC')::DATE AS today,
        (SELECT count(*) FROM loaded WHERE turn = r.turn) AS files_loaded,
        (SELECT count(DISTINCT source_file) FROM judged WHERE turn = r.turn AND file_failed) AS failed_files,
        (SELECT count(*) FROM judged
         WHERE turn = r.turn AND NOT file_failed AND NOT coalesce(yield_pct BETWEEN -2 AND 25, false)) AS dropped_records,
        (SELECT count(*) FROM days
         WHERE turn = r.turn AND maturities && [3, 24, 120, 360] AND NOT maturities @> [24, 120]) AS warned_dates,
        (SELECT coalesce(sum(len(maturities)), 0) FROM days WHERE turn = r.turn)::BIGINT AS current_rows,
        (SELECT max(curve_date) FROM days WHERE turn = r.turn) AS latest_curve_date
    FROM runs r
)
SELECT * EXCLUDE (completed, today),
    CASE WHEN completed AND failed_files = 0 AND latest_curve_date + 7 >= today THEN 'COMPLETED' ELSE 'FAILED' END AS state,
    CASE WHEN state = 'COMPLETED' AND dropped_records + warned_dates = 0 THEN 'HEALTHY' ELSE 'ATTENTION NEEDED' END AS status
FROM counts
