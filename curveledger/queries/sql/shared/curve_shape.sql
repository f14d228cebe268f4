CASE WHEN spread_10y_2y < 0 THEN 'inverted' WHEN spread_10y_2y < 0.1 THEN 'flat' WHEN spread_10y_2y >= 0.1 THEN 'normal' END
