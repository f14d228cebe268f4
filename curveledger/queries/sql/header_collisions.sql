WITH ${all_files}, ${csv},
maturities AS (SELECT *, ${months_of_name} AS maturity_months FROM headers),
conflicts AS (
    SELECT file_id, maturity_months, line_number
    FROM maturities JOIN fields USING (file_id, place)
    WHERE line_number > 1 AND trim(field, ' ') <> ''
    GROUP BY ALL
    HAVING count(DISTINCT trim(field, ' ')) > 1
)
SELECT file_id, maturity_months, list(header ORDER BY place) AS headers,
    (SELECT count(*) FROM conflicts c WHERE c.file_id = m.file_id AND c.maturity_months = m.maturity_months) AS conflicting_lines
FROM maturities m
WHERE maturity_months IS NOT NULL
GROUP BY file_id, maturity_months
HAVING count(*) > 1
