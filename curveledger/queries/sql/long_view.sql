WITH ${raw_cells}, ${typed}, ${current_yields}
SELECT curve_id, maturity_months, count(DISTINCT curve_date) AS pending_dates, max(curve_date) AS latest_pending_date
FROM valid ANTI JOIN current_yields USING (curve_id, curve_date, maturity_months)
GROUP BY ALL
