WITH ${all_files}, ${csv},
file_dates AS (
    SELECT DISTINCT file_id, ${date_of_text} AS curve_date
    FROM (SELECT file_id, field AS date_text FROM fields WHERE place = 1)
    WHERE curve_date IS NOT NULL
),
paired AS (
    SELECT file_id, curve_id, file_year,
        lag(file_id) OVER (PARTITION BY curve_id, file_year ORDER BY file_modified_at, file_id) AS previous_file_id
    FROM files
)
SELECT paired.*, count(*)::INT AS lost_dates, min(earlier.curve_date) AS first_lost_date,
    max(earlier.curve_date) AS last_lost_date
FROM paired
JOIN file_dates earlier ON earlier.file_id = previous_file_id
ANTI JOIN file_dates own ON own.file_id = paired.file_id AND own.curve_date = earlier.curve_date
GROUP BY ALL
