WITH ${current_yields},
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY curve_id ORDER BY curve_date) AS day_number,
        max(curve_date) OVER (PARTITION BY curve_id) AS curve_end
    FROM current_yields
)
SELECT curve_id, maturity_months, min(curve_date) AS first_date, max(curve_date) AS last_date, count(*) AS quoted_dates,
    max(day_number) - min(day_number) + 1 - count(*) AS missing_dates, coalesce(max(step) - 1, 0) AS longest_gap,
    min(day_number) > 1 AS added_later, max(curve_date) < max(curve_end) AS discontinued
FROM (SELECT *, day_number - lag(day_number) OVER (PARTITION BY curve_id, maturity_months ORDER BY curve_date) AS step FROM numbered)
GROUP BY ALL
