WITH ${logged},
curves AS (SELECT curve_id FROM run_events UNION SELECT curve_id FROM yield_history UNION SELECT curve_id FROM job_runs),
${latest_updates},
pages AS (
    SELECT curve_id, run_id, status, 'curve_' || curve_id || '/' || unnest(['latest', 'run_' || run_id]) || '.html' AS path
    FROM latest_updates
    LEFT JOIN (SELECT curve_id, last(run_id ORDER BY started_at, run_id) AS run_id FROM job_runs GROUP BY ALL) USING (curve_id)
)
SELECT * FROM pages WHERE path IS NOT NULL
