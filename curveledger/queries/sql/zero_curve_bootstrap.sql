WITH RECURSIVE ${current_yields}, ${discount_factors}
SELECT *,
    CASE WHEN discount_factor > 0 THEN round(200 * (pow(discount_factor, -6 / maturity_months) - 1), 8) END AS zero_pct
FROM discount_factors
