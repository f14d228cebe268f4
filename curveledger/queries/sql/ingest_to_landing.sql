WITH ${landed}
SELECT r.run_id, r.curve_id,
    (SELECT count(*) FROM files f WHERE f.run_id = r.run_id) AS files_written,
    (SELECT coalesce(sum(strlen(payload)), 0) FROM files f WHERE f.run_id = r.run_id)::BIGINT AS bytes_written,
    CASE WHEN stop.run_id IS NULL THEN 'complete' WHEN stop.file_id IS NULL THEN 'missing' ELSE 'invalid' END AS outcome,
    stop.failed_year
FROM job_runs r LEFT JOIN fetched stop ON stop.run_id = r.run_id AND stop.file_year = stop.failed_year
