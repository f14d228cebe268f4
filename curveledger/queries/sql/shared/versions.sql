-- The version history of the rows in `evidence`.
winners AS (
    SELECT *, lag(yield_pct) OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY file_modified_at) AS previous
    FROM (
        SELECT * FROM evidence
        QUALIFY row_number() OVER (
            PARTITION BY curve_id, curve_date, maturity_months, file_modified_at ORDER BY source_file DESC, yield_pct DESC
        ) = 1
    )
),
numbered AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM yield_pct) OVER (
        PARTITION BY curve_id, curve_date, maturity_months ORDER BY file_modified_at
    ) AS version
    FROM winners
),
versions AS (
    SELECT curve_id, curve_date, maturity_months,
        min(file_modified_at) AS start_at,
        lead(min(file_modified_at)) OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY version) AS end_at,
        min(yield_pct) AS yield_pct,
        arg_max(source_file, file_modified_at) AS source_file
    FROM numbered
    GROUP BY curve_id, curve_date, maturity_months, version
)
