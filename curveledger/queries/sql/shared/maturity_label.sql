CASE WHEN maturity_months > 0 AND maturity_months % 12 = 0 THEN (maturity_months / 12)::BIGINT || 'Y'
    ELSE regexp_replace(maturity_months::VARCHAR, '\.0$', '') || 'M'
END
