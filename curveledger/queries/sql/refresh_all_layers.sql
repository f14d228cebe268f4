WITH ${all_files}, ${file_cells}, ${typed}, ${newest}, ${metrics}
SELECT * FROM metrics
JOIN (SELECT curve_id, max(curve_date) >= DATE '2025-02-08' AS healthy FROM known GROUP BY ALL) USING (curve_id)
