WITH ${logged},
owned AS (
    SELECT r.run_id, u.update_id, u.started_at AS update_start, u.state
    FROM updates u JOIN job_runs r
        ON r.curve_id = u.curve_id AND r.started_at BETWEEN u.started_at - INTERVAL 1 HOUR AND u.started_at
    QUALIFY row_number() OVER (PARTITION BY u.curve_id, u.update_id ORDER BY r.started_at DESC, r.run_id DESC) = 1
)
SELECT run_id, curve_id, count(update_id) OVER (PARTITION BY run_id) AS updates, update_id,
    if(update_id IS NULL, 'UNKNOWN', state) AS state
FROM job_runs LEFT JOIN owned USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY update_start DESC, update_id DESC) = 1
