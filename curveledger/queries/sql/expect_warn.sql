WITH known AS (SELECT * FROM yield_history WHERE end_at IS NULL), ${metrics}
SELECT curve_id, 'has_10y_and_2y' AS rule_name, count(y_10y + y_2y) AS passed_records, count(*) - passed_records AS failed_records
FROM metrics
GROUP BY curve_id
