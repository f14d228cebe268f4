-- The lines, fields and headers of the payloads in `files`.
lines AS (
    SELECT * FROM (
        SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_number
        FROM (SELECT file_id, regexp_split_to_array(ltrim(payload, chr(65279)), '\r\n|\r|\n') AS parts FROM files)
    )
    WHERE regexp_matches(line, '[^ \t]')
),
fields AS (
    SELECT file_id, line_number, place,
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field
        END AS field
    FROM (
        SELECT file_id, line_number, unnest(parts) AS field, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS parts FROM lines)
    )
),
headers AS (
    SELECT file_id, place, field AS header,
        lower(trim(regexp_replace(field, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS words,
        CASE WHEN starts_with(field, '_') THEN field WHEN regexp_matches(words, '^[0-9]') THEN 't_' || words ELSE words END AS name
    FROM fields
    WHERE line_number = 1
),
kept_headers AS (
    SELECT * FROM headers WHERE name <> '' QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY place) = 1
),
line_widths AS (
    SELECT file_id, line_number, count(*)::INT AS found_fields,
        first(count(*)) OVER (PARTITION BY file_id ORDER BY line_number)::INT AS expected_fields
    FROM fields
    GROUP BY file_id, line_number
),
named_fields AS (
    SELECT file_id, line_number, name, field
    FROM fields JOIN kept_headers USING (file_id, place)
    WHERE line_number > 1 AND field <> ''
)
