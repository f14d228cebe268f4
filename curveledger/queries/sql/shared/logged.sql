logged AS (
    SELECT event_id, curve_id, event_type, event_ts, origin.update_id, origin.flow_name,
        CASE WHEN json_valid(details) THEN details END AS body,
        body ->> '$.update_progress.state' AS state,
        (body ->> '$.flow_progress.metrics.num_output_rows')::BIGINT AS output_rows
    FROM run_events
),
progress AS (SELECT * FROM logged WHERE event_type = 'update_progress'),
flows AS (SELECT * FROM logged WHERE event_type = 'flow_progress'),
rule_entries AS (
    SELECT curve_id, update_id, event_ts, entry ->> 'dataset' AS dataset, entry ->> 'name' AS rule_name,
        (entry ->> 'passed_records')::BIGINT AS passed, (entry ->> 'failed_records')::BIGINT AS failed
    FROM (SELECT *, unnest(json_extract(body, '$.flow_progress.data_quality.expectations[*]')) AS entry FROM flows)
),
last_progress AS (
    SELECT * FROM progress
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY curve_id, update_id ORDER BY event_ts DESC, event_id DESC) = 1
),
updates AS (
    SELECT curve_id, update_id, started_at, last_event_at,
        CASE WHEN p.event_id IS NULL THEN 'UNKNOWN' ELSE p.state END AS state,
        coalesce(flagged, 0)::BIGINT AS flagged_records,
        coalesce(written, 0)::BIGINT AS rows_written
    FROM (
        SELECT curve_id, update_id, min(event_ts) AS started_at, max(event_ts) AS last_event_at
        FROM logged WHERE update_id IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN last_progress p USING (curve_id, update_id)
    LEFT JOIN (SELECT curve_id, update_id, sum(failed) AS flagged FROM rule_entries GROUP BY ALL) USING (curve_id, update_id)
    LEFT JOIN (SELECT curve_id, update_id, sum(output_rows) AS written FROM flows GROUP BY ALL) USING (curve_id, update_id)
)
