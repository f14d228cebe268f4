WITH ${valid},
evidence AS (
    SELECT curve_id, curve_date, maturity_months, yield_pct, source_file, file_modified_at FROM valid
    UNION ALL
    SELECT curve_id, curve_date, maturity_months, yield_pct, source_file, start_at
    FROM yield_history SEMI JOIN valid USING (curve_id, curve_date, maturity_months)
),
${versions}
SELECT * EXCLUDE (source_file) FROM versions
UNION ALL
SELECT curve_id, curve_date, maturity_months, start_at, end_at, yield_pct
FROM yield_history ANTI JOIN valid USING (curve_id, curve_date, maturity_months)
