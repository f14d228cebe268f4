WITH evidence AS (
    SELECT curve_id, curve_date, maturity_months, yield_pct, source_file, start_at AS file_modified_at FROM yield_history
),
${versions}
SELECT * EXCLUDE (source_file) FROM versions
