files AS (
    SELECT *, 'curve_' || curve_id || '/run_' || run_id || '/yields_' || file_year || '.csv' AS source_file
    FROM feed_files
    WHERE starts_with(ltrim(payload, chr(65279)), 'Date')
)
