WITH ${moves}
SELECT curve_id, year(curve_date)::INT AS curve_year,
    row_number() OVER (
        PARTITION BY curve_id, year(curve_date) ORDER BY abs(yield_change) DESC, curve_date, maturity_months
    )::INT AS move_rank,
    curve_date, previous_date, maturity_months, yield_change
FROM moves
WHERE yield_change <> 0
QUALIFY move_rank <= 10
