CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast(trim(cell, ' ') AS DOUBLE)
END
