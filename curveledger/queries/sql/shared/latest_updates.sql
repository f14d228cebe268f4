-- The latest update of each curve in `curves`.
latest_updates AS (
    SELECT *, ${status} AS status
    FROM (
        SELECT curve_id, update_id,
            CASE WHEN p.event_id IS NULL THEN 'UNKNOWN' ELSE p.state END AS state,
            coalesce(u.rows_written, 0) AS rows_written,
            coalesce(u.flagged_records, 0) AS flagged_records
        FROM curves
        LEFT JOIN (
            SELECT * FROM progress QUALIFY row_number() OVER (PARTITION BY curve_id ORDER BY event_ts DESC, event_id DESC) = 1
        ) p USING (curve_id)
        LEFT JOIN updates u USING (curve_id, update_id)
    )
)
