WITH ${all_files}, ${csv}
SELECT curve_id, source_file, line_number, place::INT AS column_number, header, field AS cell
FROM fields JOIN files USING (file_id) LEFT JOIN headers USING (file_id, place)
WHERE line_number > 1
