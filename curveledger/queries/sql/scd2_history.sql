WITH ${valid}, evidence AS (FROM valid), ${versions}
SELECT curve_id, curve_date, maturity_months, ${maturity_label} AS maturity_label, v.yield_pct, v.source_file,
    start_at, end_at, max(file_modified_at) AS confirmed_at
FROM versions v JOIN (SELECT * EXCLUDE (maturity_label) FROM winners) USING (curve_id, curve_date, maturity_months)
WHERE end_at IS NULL OR file_modified_at < end_at
GROUP BY ALL
