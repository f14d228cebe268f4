WITH ${valid}, ${newest},
target AS (
    SELECT * FROM yield_history WHERE end_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY start_at DESC, yield_pct DESC) = 1
),
paired AS (
    SELECT curve_id, curve_date, maturity_months, t.yield_pct AS held, t.start_at, k.yield_pct AS offered, k.file_modified_at,
        coalesce(t.start_at IS NULL OR k.file_modified_at > t.start_at, false) AS taken
    FROM target t FULL JOIN known k USING (curve_id, curve_date, maturity_months)
)
SELECT curve_id, curve_date, maturity_months,
    if(taken, offered, held) AS yield_pct,
    if(taken, file_modified_at, start_at) AS confirmed_at,
    held AS previous_yield_pct,
    CASE WHEN held IS NULL THEN 'inserted' WHEN yield_pct <> held THEN 'updated' ELSE 'unchanged' END AS action
FROM paired
