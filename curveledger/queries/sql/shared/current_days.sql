${current_yields},
current_days AS (
    SELECT curve_id, curve_date, ${key_yield_columns}
    FROM current_yields
    GROUP BY ALL
)
