WITH ${all_files}, ${csv}
SELECT
    CASE WHEN regexp_matches(name, '[^a-z0-9_]') THEN 'x__' || lower(hex(name))
        WHEN name IN ('curve_id', 'date_text', 'rescued_data', 'source_file', 'file_modified_at', 'ingested_at', 'batch_id')
            THEN name || '_'
        ELSE name
    END AS column_name,
    count(*) AS filled_cells, count(DISTINCT file_id) AS files, min(file_modified_at) AS first_filled_at
FROM named_fields JOIN files USING (file_id)
WHERE name <> 'date'
GROUP BY ALL
