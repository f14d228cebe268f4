WITH ${checked},
loads AS (
    SELECT curve_id, source_file, file_modified_at, ingested_at, string_split(source_file, '/')[-1] AS file_name,
        bool_or(bad_date OR bad_maturity) AS is_bad, count(*) FILTER (NOT bad_yield) AS accepted_rows
    FROM checked
    GROUP BY ALL
),
corrected AS (
    SELECT *, (
        SELECT min(g.ingested_at) FROM loads g
        WHERE NOT g.is_bad AND g.curve_id = l.curve_id AND g.file_name = l.file_name AND g.file_modified_at > l.file_modified_at
    ) AS corrected_at
    FROM loads l
),
free_moments AS (
    SELECT curve_id, ingested_at FROM loads m
    WHERE NOT EXISTS (
        FROM corrected b
        WHERE b.is_bad AND b.curve_id = m.curve_id AND b.ingested_at <= m.ingested_at
            AND coalesce(b.corrected_at > m.ingested_at, true)
    )
),
timed AS (
    SELECT *, CASE WHEN NOT is_bad THEN (
        SELECT min(f.ingested_at) FROM free_moments f WHERE f.curve_id = c.curve_id AND f.ingested_at >= c.ingested_at
    ) END AS published_at
    FROM corrected c
)
SELECT curve_id, source_file, file_modified_at, ingested_at,
    CASE WHEN is_bad THEN if(corrected_at IS NULL, 'FAILED', 'CORRECTED')
        WHEN published_at = ingested_at THEN 'COMPLETED'
        WHEN published_at IS NOT NULL THEN 'RESUMED'
        ELSE 'BLOCKED'
    END AS state,
    published_at,
    if(published_at IS NULL, 0, accepted_rows) AS published_rows
FROM timed
