WITH ${checked},
loads AS (
    SELECT curve_id, ingested_at, count(*) AS input_rows, bool_or(bad_date OR bad_maturity) AS failed,
        [count(*) FILTER (bad_date), count(*) FILTER (bad_maturity), count(*) FILTER (bad_yield)] AS failures
    FROM checked
    GROUP BY ALL
)
SELECT curve_id, ingested_at,
    unnest(['valid_curve_date', 'known_maturity', 'yield_in_range']) AS rule_name,
    input_rows - unnest(failures) AS passed_records,
    unnest(failures) AS failed_records,
    if(failed, 'FAILED', 'COMPLETED') AS state,
    if(failed, 0, input_rows - failures[3]) AS rows_written
FROM loads
