WITH ${raw_cells}
SELECT curve_id, name AS column_name,
    count(*) FILTER (cell IS NULL) AS null_cells,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_cells,
    count(*) FILTER (trim(cell, ' ') <> '' AND number IS NULL) AS unreadable_cells,
    count(*) FILTER (number NOT BETWEEN -2 AND 25) AS out_of_range_cells,
    count(*) FILTER (number BETWEEN -2 AND 25) AS valid_cells,
    min(number) FILTER (number BETWEEN -2 AND 25) AS min_yield_pct,
    max(number) FILTER (number BETWEEN -2 AND 25) AS max_yield_pct
FROM (SELECT *, ${number_of_cell} AS number FROM cells)
GROUP BY ALL
