WITH ${current_yields}
SELECT curve_id, year(curve_date)::INT AS file_year,
    dense_rank() OVER (PARTITION BY curve_id, year(curve_date) ORDER BY curve_date DESC)::INT AS line_number,
    dense_rank() OVER (PARTITION BY curve_id, year(curve_date) ORDER BY maturity_months)::INT AS column_number,
    strftime(curve_date, '%m/%d/%Y') AS date_text,
    replace(replace(${maturity_label}, 'M', ' Mo'), 'Y', ' Yr') AS header,
    yield_pct
FROM current_yields
