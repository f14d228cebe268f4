WITH ${raw_cells}, ${typed},
early AS (
    FROM valid SEMI JOIN (FROM raw_yields WHERE ingested_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') USING (curve_id, source_file)
),
stages AS (
    SELECT 'old' AS stage, * FROM (WITH evidence AS (FROM early WHERE yield_pct BETWEEN 0 AND 20), ${layer_sizes})
    UNION ALL
    SELECT 'rebuilt', * FROM (WITH evidence AS (FROM early), ${layer_sizes})
    UNION ALL
    SELECT 'updated', * FROM (WITH evidence AS (FROM valid), ${layer_sizes})
)
SELECT *, coalesce(latest_curve_date + 7 >= if(stage = 'updated', DATE '2025-02-15', DATE '2025-02-01'), false) AS healthy
FROM stages
