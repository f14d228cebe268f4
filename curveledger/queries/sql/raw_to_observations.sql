WITH ${raw_cells}, ${typed}
SELECT curve_id, curve_date, maturity_months, ${maturity_label} AS maturity_label, yield_pct,
    source_file, file_modified_at, ingested_at
FROM valid
