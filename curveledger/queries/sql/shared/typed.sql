-- The observations in `cells`, and those of them that get published.
typed AS (
    SELECT *, bool_or(curve_date IS NULL) OVER (PARTITION BY curve_id, source_file) AS file_failed
    FROM (
        SELECT *, ${date_of_text} AS curve_date, ${months_of_name} AS maturity_months, ${number_of_cell} AS yield_pct
        FROM cells
        WHERE trim(cell, ' ') <> ''
    )
    WHERE maturity_months IS NOT NULL
),
valid AS (SELECT * FROM typed WHERE NOT file_failed AND yield_pct BETWEEN -2 AND 25)
