-- The newest row of each value in `valid`.
known AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY curve_id, curve_date, maturity_months
        ORDER BY file_modified_at DESC, source_file DESC, yield_pct DESC
    ) = 1
)
