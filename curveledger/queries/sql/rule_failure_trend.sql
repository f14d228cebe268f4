WITH ${logged},
days AS (
    SELECT rule_name, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
        coalesce(sum(passed), 0)::BIGINT AS passed_records, coalesce(sum(failed), 0)::BIGINT AS failed_records,
        count(DISTINCT curve_id) FILTER (failed > 0) AS failing_curves
    FROM rule_entries
    WHERE rule_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, failed_records / nullif(passed_records + failed_records, 0) AS failure_rate,
    sum(failed_records) OVER week / nullif(sum(passed_records + failed_records) OVER week, 0) AS failure_rate_7d
FROM days
WINDOW week AS (PARTITION BY rule_name ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
