SELECT file_id,
    CASE WHEN text IS NULL OR NOT regexp_matches(text, '[^ \t\r\n]') THEN 'empty'
        WHEN starts_with(text, 'Date') THEN 'valid'
        ELSE 'bad_header'
    END AS verdict,
    CASE WHEN verdict <> 'empty' THEN left(lines[1], 80) END AS header_start,
    coalesce(strlen(payload), 0) AS payload_bytes,
    CASE WHEN verdict = 'valid' THEN len([line FOR line IN lines[2:] IF regexp_matches(line, '[^ \t]')]) END AS data_lines
FROM (SELECT *, ltrim(payload, chr(65279)) AS text, regexp_split_to_array(text, '\r\n|\r|\n') AS lines FROM feed_files)
