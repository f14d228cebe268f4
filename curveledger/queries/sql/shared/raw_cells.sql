cells AS (
    SELECT * FROM raw_yields UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^t_')))
)
