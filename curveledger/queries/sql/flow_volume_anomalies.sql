WITH ${logged},
volumes AS (
    SELECT curve_id, flow_name, update_id, sum(output_rows)::BIGINT AS rows_written, min(event_ts) AS first_at
    FROM flows
    WHERE update_id IS NOT NULL AND flow_name IS NOT NULL AND output_rows IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT * EXCLUDE (first_at), median(rows_written::DOUBLE) OVER recent AS baseline_rows
    FROM volumes
    WINDOW recent AS (PARTITION BY curve_id, flow_name ORDER BY first_at, update_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 3
)
SELECT *, if(rows_written < baseline_rows / 2, 'drop', 'surge') AS direction
FROM judged
WHERE rows_written < baseline_rows / 2 OR rows_written > baseline_rows * 2
