WITH RECURSIVE ${current_yields}, ${discount_factors}
SELECT curve_id, curve_date, from_months, maturity_months AS to_months,
    CASE WHEN least(earlier_factor, discount_factor) > 0
        THEN round(200 * (pow(earlier_factor / discount_factor, 6 / (maturity_months - from_months)) - 1), 8)
    END AS forward_pct
FROM (
    SELECT *, lag(maturity_months, 1, 0) OVER by_maturity AS from_months,
        lag(discount_factor, 1, 1) OVER by_maturity AS earlier_factor
    FROM discount_factors
    WINDOW by_maturity AS (PARTITION BY curve_id, curve_date ORDER BY maturity_months)
)
