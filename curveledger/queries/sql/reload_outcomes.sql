WITH ${valid}, evidence AS (FROM valid), ${versions},
classed AS (
    SELECT curve_id, source_file, file_modified_at, 'input' AS class FROM yield_observations
    UNION ALL
    SELECT curve_id, source_file, file_modified_at, 'valid' FROM valid
    UNION ALL
    SELECT curve_id, source_file, file_modified_at,
        CASE WHEN previous IS NULL THEN 'new' WHEN previous = yield_pct THEN 'unchanged' ELSE 'revised' END
    FROM winners
)
SELECT curve_id, source_file, file_modified_at,
    count(*) FILTER (class = 'input') AS input_rows,
    count(*) FILTER (class = 'input') - count(*) FILTER (class = 'valid') AS invalid_rows,
    count(*) FILTER (class = 'valid') - count(*) FILTER (class IN ('new', 'revised', 'unchanged')) AS superseded_rows,
    count(*) FILTER (class = 'new') AS new_rows,
    count(*) FILTER (class = 'revised') AS revised_rows,
    count(*) FILTER (class = 'unchanged') AS unchanged_rows
FROM classed
GROUP BY ALL
