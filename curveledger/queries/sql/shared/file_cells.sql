${csv},
cells AS (
    SELECT curve_id, source_file, file_modified_at, name, field AS cell,
        max(field) FILTER (name = 'date') OVER (PARTITION BY file_id, line_number) AS date_text
    FROM named_fields JOIN files USING (file_id)
)
