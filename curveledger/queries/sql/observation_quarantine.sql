WITH ${checked}
SELECT curve_id, curve_date, maturity_months, CASE WHEN isfinite(yield_pct) THEN yield_pct END AS yield_pct,
    source_file, file_modified_at,
    list_where(['valid_curve_date', 'known_maturity', 'yield_in_range'], [bad_date, bad_maturity, bad_yield]) AS failed_rules,
    if(bad_date OR bad_maturity, 'fail', 'drop') AS action
FROM checked
WHERE bad_date OR bad_maturity OR bad_yield
