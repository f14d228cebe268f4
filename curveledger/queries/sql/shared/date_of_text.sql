CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date_text NOT LIKE '%0000'
    THEN try_strptime(date_text, '%m/%d/%Y')::DATE
END
