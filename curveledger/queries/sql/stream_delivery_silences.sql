WITH ${all_files}
SELECT curve_id, arrived_at AS silent_since, lead(arrived_at) OVER (PARTITION BY curve_id ORDER BY arrived_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, stream_end)) - epoch_us(arrived_at)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT curve_id, arrived_at, (SELECT max(arrived_at) FROM feed_files) AS stream_end FROM files)
QUALIFY silent_hours > 72
