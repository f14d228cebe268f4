WITH ${logged},
ended AS (
    SELECT *, count(*) FILTER (state = 'COMPLETED') OVER in_time AS streak, lead(event_ts) OVER in_time AS next_end
    FROM last_progress
    WHERE state IN ('FAILED', 'COMPLETED')
    WINDOW in_time AS (PARTITION BY curve_id ORDER BY event_ts, event_id)
)
SELECT curve_id, first(update_id ORDER BY event_ts, event_id) AS first_update_id, min(event_ts) AS failed_at,
    count(*) AS failed_updates, last(next_end ORDER BY event_ts, event_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS outage_seconds
FROM ended
WHERE state = 'FAILED'
GROUP BY curve_id, streak
