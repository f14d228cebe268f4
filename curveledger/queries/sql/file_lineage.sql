SELECT curve_id, source_file, file_modified_at, count(DISTINCT ingested_at) AS loads, count(*) AS raw_rows,
    count(rescued_data) AS rescued_rows, (epoch_us(min(ingested_at)) - epoch_us(file_modified_at)) / 1e6 AS load_delay_seconds
FROM raw_yields
GROUP BY curve_id, source_file, file_modified_at
