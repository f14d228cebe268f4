WITH ${valid},
winners AS (
    SELECT *, file_modified_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AS is_recent FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY curve_id, curve_date, maturity_months, file_modified_at ORDER BY source_file DESC, yield_pct DESC
    ) = 1
)
SELECT curve_id, curve_date, maturity_months, file_modified_at, yield_pct, source_file
FROM winners
WINDOW in_time AS (PARTITION BY curve_id, curve_date, maturity_months, is_recent ORDER BY file_modified_at)
QUALIFY is_recent
    OR lag(yield_pct) OVER in_time IS DISTINCT FROM yield_pct
    OR lead(yield_pct) OVER in_time IS DISTINCT FROM yield_pct
