WITH ${valid},
compared AS (
    SELECT *, max(epoch_us(file_modified_at)) OVER (
        PARTITION BY curve_id, curve_date, maturity_months ORDER BY epoch_us(ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(file_modified_at) AS lateness
    FROM valid
)
SELECT curve_id, source_file, ingested_at, count(*) AS valid_rows, count(*) FILTER (lateness > 0) AS late_rows,
    max(lateness) / 1e6 AS max_lateness_seconds
FROM compared
GROUP BY ALL
HAVING late_rows > 0
