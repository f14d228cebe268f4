WITH ${valid}, evidence AS (FROM valid), ${versions}
SELECT curve_id, curve_date, maturity_months, file_modified_at, source_file, yield_pct, previous AS previous_yield_pct
FROM winners
