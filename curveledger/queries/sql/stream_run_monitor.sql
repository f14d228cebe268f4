WITH ${logged}, curves AS (SELECT DISTINCT curve_id FROM run_events), ${latest_updates}
SELECT curve_id, update_id, state, flagged_records, status,
    (SELECT max(event_ts) FROM progress p WHERE p.curve_id = u.curve_id AND p.state = 'COMPLETED') AS last_completed_at
FROM latest_updates u
