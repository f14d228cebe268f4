WITH ${current_yields},
stepped AS (
    SELECT *, round(yield_pct - lag(yield_pct) OVER series, 4) AS rise, round(yield_pct - lead(yield_pct) OVER series, 4) AS fall,
        row_number() OVER series - row_number() OVER (PARTITION BY curve_id, maturity_months, yield_pct ORDER BY curve_date) AS run
    FROM current_yields
    WINDOW series AS (PARTITION BY curve_id, maturity_months ORDER BY curve_date)
),
measured AS (SELECT *, count(*) OVER (PARTITION BY curve_id, maturity_months, yield_pct, run) AS run_length FROM stepped)
SELECT curve_id, curve_date, maturity_months, yield_pct, if(run_length >= 5, 'frozen', 'spike') AS reason, run_length
FROM measured
WHERE run_length >= 5 OR (rise >= 0.5 AND fall >= 0.5) OR (rise <= -0.5 AND fall <= -0.5)
