wanted AS (
    SELECT run_id, unnest(generate_series(coalesce(start_year, this_year), this_year))::INT AS file_year
    FROM (SELECT *, year(started_at AT TIME ZONE 'UTC') AS this_year FROM job_runs)
),
fetched AS (
    SELECT *, min(file_year) FILTER (NOT coalesce(starts_with(ltrim(payload, chr(65279)), 'Date'), false))
        OVER (PARTITION BY run_id) AS failed_year
    FROM wanted LEFT JOIN feed_files USING (run_id, file_year)
),
files AS (
    SELECT *, 'curve_' || curve_id || '/run_' || run_id || '/yields_' || file_year || '.csv' AS source_file
    FROM fetched
    WHERE failed_year IS NULL OR file_year < failed_year
)
