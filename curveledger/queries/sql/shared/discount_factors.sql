-- The discount factors of `current_yields`, half-year by half-year. It needs WITH RECURSIVE.
quotes AS (
    SELECT * FROM current_yields WHERE maturity_months <= 600
    QUALIFY min(maturity_months) OVER (PARTITION BY curve_id, curve_date) <= 6
),
bounds AS (
    SELECT curve_id, curve_date, n,
        max(maturity_months) FILTER (maturity_months <= 6 * n) AS lower_months,
        min(maturity_months) FILTER (maturity_months >= 6 * n) AS upper_months,
        arg_max(yield_pct, maturity_months) FILTER (maturity_months <= 6 * n) AS lower_pct,
        arg_min(yield_pct, maturity_months) FILTER (maturity_months >= 6 * n) AS upper_pct
    FROM (SELECT *, unnest(range(1, 101)) AS n FROM quotes)
    GROUP BY ALL
),
coupons AS MATERIALIZED (
    SELECT curve_id, curve_date, n, lower_months = upper_months AS quoted,
        if(quoted, lower_pct, lower_pct + (upper_pct - lower_pct) * (6 * n - lower_months) / (upper_months - lower_months)) / 200 AS c
    FROM bounds
    WHERE upper_months IS NOT NULL
),
factors AS (
    SELECT curve_id, curve_date, n, quoted, 0::DOUBLE AS earlier, 1 / (1 + c) AS factor FROM coupons WHERE n = 1
    UNION ALL
    SELECT k.curve_id, k.curve_date, k.n, k.quoted, f.earlier + f.factor, (1 - k.c * (f.earlier + f.factor)) / (1 + k.c)
    FROM factors f JOIN coupons k ON k.curve_id = f.curve_id AND k.curve_date = f.curve_date AND k.n = f.n + 1
),
discount_factors AS (
    SELECT curve_id, curve_date, (6 * n)::DOUBLE AS maturity_months, factor AS discount_factor FROM factors WHERE quoted
)
