CASE WHEN regexp_full_match(name, 't_[0-9]+(_[0-9]+)?_(mo|months?|yr|years?)') THEN
    round(try_cast(replace(regexp_extract(name, '[0-9]+(_[0-9]+)?'), '_', '.') AS DOUBLE) * if(name LIKE '%y%', 12, 1), 10)
END
