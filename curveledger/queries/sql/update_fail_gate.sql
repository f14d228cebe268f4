WITH ${checked},
loads AS (
    SELECT curve_id, ingested_at, count(*) AS input_rows, count(*) FILTER (bad_date OR bad_maturity) AS fatal_rows,
        count(*) FILTER (NOT bad_yield) AS in_range_rows
    FROM checked
    GROUP BY ALL
)
SELECT curve_id, ingested_at, input_rows, fatal_rows,
    CASE WHEN fatal_so_far > fatal_rows THEN 'BLOCKED' WHEN fatal_rows > 0 THEN 'FAILED' ELSE 'COMPLETED' END AS state,
    if(state = 'COMPLETED', in_range_rows, 0) AS published_rows
FROM (SELECT *, sum(fatal_rows) OVER (PARTITION BY curve_id ORDER BY ingested_at) AS fatal_so_far FROM loads)
