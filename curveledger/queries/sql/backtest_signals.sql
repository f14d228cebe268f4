WITH legs AS (
    SELECT r.request_id, h.curve_date AS signal_date,
        max(h.yield_pct) FILTER (h.maturity_months = 24) AS y_2y,
        max(h.yield_pct) FILTER (h.maturity_months = 120) AS y_10y
    FROM asof_requests r JOIN yield_history h USING (curve_id)
    WHERE h.maturity_months IN (24, 120)
        AND (r.curve_date IS NULL OR h.curve_date <= r.curve_date)
        AND h.start_at <= r.known_at AND (h.end_at IS NULL OR h.end_at > r.known_at)
    GROUP BY ALL
),
newest AS (
    SELECT * FROM legs WHERE y_2y IS NOT NULL AND y_10y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY signal_date DESC) = 1
)
SELECT *, round(y_10y - y_2y, 4) AS spread_10y_2y, ${curve_shape} AS curve_shape
FROM (SELECT DISTINCT request_id FROM asof_requests) LEFT JOIN newest USING (request_id)
