WITH ${logged}
SELECT curve_id, update_id,
    row_number() OVER (PARTITION BY curve_id, update_id ORDER BY flow_name NULLS FIRST)::INT AS position,
    flow_name, sum(output_rows)::BIGINT AS rows_written, count(*) AS batches
FROM flows
WHERE update_id IS NOT NULL AND output_rows IS NOT NULL
GROUP BY curve_id, update_id, flow_name
