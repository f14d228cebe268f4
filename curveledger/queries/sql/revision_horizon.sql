WITH revisions AS (
    SELECT curve_id, (year(start_at AT TIME ZONE 'UTC') - year(curve_date))::INT AS years_back
    FROM (SELECT curve_id, curve_date, maturity_months, start_at, max(yield_pct) AS pct FROM yield_history GROUP BY ALL)
    QUALIFY pct <> lag(pct) OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY start_at)
)
SELECT *, sum(revisions) OVER (PARTITION BY curve_id ORDER BY years_back) / sum(revisions) OVER (PARTITION BY curve_id)
    AS share_within
FROM (SELECT curve_id, years_back, count(*) AS revisions FROM revisions GROUP BY ALL)
