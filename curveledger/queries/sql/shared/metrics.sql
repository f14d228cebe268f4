-- The daily metrics of the yields in `known`.
metrics AS (
    SELECT *,
        round(y_10y - y_2y, 4) AS spread_10y_2y,
        round(y_10y - y_3m, 4) AS spread_10y_3m,
        ${curve_shape} AS curve_shape,
        round(y_10y - lag(y_10y) OVER (PARTITION BY curve_id ORDER BY curve_date), 4) AS change_1d_10y
    FROM (
        SELECT curve_id, curve_date, ${key_yield_columns}
        FROM known
        WHERE maturity_months IN (3, 24, 120, 360)
        GROUP BY ALL
    )
)
