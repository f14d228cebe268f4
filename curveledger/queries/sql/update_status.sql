WITH ${logged}
SELECT curve_id, update_id, started_at, (epoch_us(last_event_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    state, flagged_records, ${status} AS status
FROM updates
