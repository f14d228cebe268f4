WITH open_rows AS (SELECT * FROM yield_history WHERE end_at IS NULL),
chosen AS (
    SELECT request_id, curve_id, max(d.curve_date) AS curve_date
    FROM asof_requests r JOIN (SELECT DISTINCT curve_id, curve_date FROM open_rows) d USING (curve_id)
    WHERE r.curve_date IS NULL OR d.curve_date <= r.curve_date
    GROUP BY request_id, curve_id
)
SELECT request_id, curve_date AS snapshot_date, maturity_months, maturity_label, yield_pct
FROM chosen JOIN open_rows USING (curve_id, curve_date)
