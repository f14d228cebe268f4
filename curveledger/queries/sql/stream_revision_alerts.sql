WITH ${valid},
candidates AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY curve_id, curve_date, maturity_months, ingested_at
        ORDER BY file_modified_at DESC, source_file DESC, yield_pct DESC
    ) = 1
),
holders AS (
    SELECT * FROM candidates
    QUALIFY coalesce(file_modified_at > max(file_modified_at) OVER (
        PARTITION BY curve_id, curve_date, maturity_months ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT curve_id, curve_date, maturity_months, ingested_at, source_file,
    lag(yield_pct) OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY ingested_at) AS old_yield_pct,
    yield_pct AS new_yield_pct, round(new_yield_pct - old_yield_pct, 4) AS revision
FROM holders
QUALIFY abs(revision) >= 0.05
