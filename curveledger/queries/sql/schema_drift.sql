WITH ${all_files}, ${csv},
paired AS (
    SELECT *, lag(file_id) OVER deliveries AS previous_file_id, lag(names) OVER deliveries AS previous_names
    FROM files JOIN (SELECT file_id, list(name ORDER BY place) AS names FROM kept_headers GROUP BY ALL) USING (file_id)
    WINDOW deliveries AS (PARTITION BY curve_id, file_year ORDER BY file_modified_at, file_id)
)
SELECT file_id, curve_id, file_year, previous_file_id,
    list_sort([n FOR n IN names IF NOT list_contains(previous_names, n)]) AS added,
    list_sort([n FOR n IN previous_names IF NOT list_contains(names, n)]) AS removed,
    [n FOR n IN names IF list_contains(previous_names, n)] <> [n FOR n IN previous_names IF list_contains(names, n)] AS reordered
FROM paired
WHERE names <> previous_names
