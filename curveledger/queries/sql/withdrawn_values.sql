WITH ${raw_cells},
dated AS (
    SELECT *, ${date_of_text} AS curve_date, ${months_of_name} AS maturity_months, ${number_of_cell} AS yield_pct FROM cells
),
valid AS (SELECT * FROM dated WHERE maturity_months IS NOT NULL AND yield_pct BETWEEN -2 AND 25),
${newest}
SELECT curve_id, curve_date, maturity_months, yield_pct, file_modified_at AS last_confirmed_at,
    max(delivered_at) AS newest_file_at, count(*) AS missed_deliveries
FROM known JOIN (SELECT DISTINCT curve_id, curve_date, file_modified_at AS delivered_at FROM dated) USING (curve_id, curve_date)
WHERE delivered_at > file_modified_at
GROUP BY ALL
