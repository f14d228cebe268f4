WITH ${current_days}
SELECT * FROM current_days WHERE coalesce(y_3m, y_2y, y_10y, y_30y) IS NOT NULL
