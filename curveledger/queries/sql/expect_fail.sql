WITH ${checked}
SELECT curve_id, source_file, count(*) AS input_rows, count(*) FILTER (bad_date OR bad_maturity) AS fatal_rows,
    list_where(['valid_curve_date', 'known_maturity'], [bool_or(bad_date), bool_or(bad_maturity)]) AS broken_rules
FROM checked
GROUP BY ALL
HAVING fatal_rows > 0
