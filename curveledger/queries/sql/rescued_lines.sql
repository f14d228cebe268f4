WITH ${all_files}, ${csv}
SELECT file_id, line_number, expected_fields, found_fields, line AS raw_line
FROM lines JOIN line_widths USING (file_id, line_number)
WHERE found_fields <> expected_fields
