WITH ${all_files}, ${csv},
packed AS (
    SELECT file_id, line_number,
        max(field) FILTER (name = 'date') AS date_text,
        list_sort(list(name || '=' || field) FILTER (name <> 'date')) AS cells
    FROM named_fields
    GROUP BY ALL
)
SELECT curve_id, source_file, file_modified_at, date_text, coalesce(cells, []) AS cells,
    CASE WHEN found_fields <> expected_fields THEN line END AS rescued_data
FROM lines
JOIN files USING (file_id)
JOIN line_widths USING (file_id, line_number)
LEFT JOIN packed USING (file_id, line_number)
WHERE line_number > 1
