WITH ${logged},
curves AS (SELECT curve_id FROM run_events UNION SELECT curve_id FROM yield_history UNION SELECT curve_id FROM job_runs),
${latest_updates},
${comparison_dates},
latest_runs AS (SELECT curve_id, last(run_id ORDER BY started_at, run_id) AS run_id FROM job_runs GROUP BY ALL)
SELECT curve_id, run_id, update_id, state, rows_written, flagged_records, status,
    latest_date AS latest_curve_date, comparison_date AS comparison_curve_date
FROM latest_updates LEFT JOIN latest_runs USING (curve_id) LEFT JOIN comparison_dates USING (curve_id)
