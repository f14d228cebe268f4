WITH valid AS (
    SELECT * FROM yield_observations
    WHERE file_modified_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
        AND curve_date IS NOT NULL AND isfinite(yield_pct) AND yield_pct BETWEEN -2 AND 25
),
${newest}, ${metrics}
SELECT * FROM metrics
