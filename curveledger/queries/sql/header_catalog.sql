WITH ${all_files}, ${csv}
SELECT header, name AS column_name, ${months_of_name} AS maturity_months, ${maturity_label} AS maturity_label,
    files, curves, first_seen_at
FROM (
    SELECT header, name, count(DISTINCT file_id) AS files, count(DISTINCT curve_id) AS curves,
        min(file_modified_at) AS first_seen_at
    FROM headers JOIN files USING (file_id)
    GROUP BY ALL
)
