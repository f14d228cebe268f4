WITH ${current_yields}, ${comparison_dates}
SELECT curve_id, maturity_months, latest_date, comparison_date,
    max(yield_pct) FILTER (curve_date = latest_date) AS latest_yield_pct,
    max(yield_pct) FILTER (curve_date = comparison_date) AS comparison_yield_pct,
    round(latest_yield_pct - comparison_yield_pct, 4) AS yield_change
FROM current_yields JOIN comparison_dates USING (curve_id)
WHERE curve_date IN (latest_date, comparison_date)
GROUP BY curve_id, maturity_months, latest_date, comparison_date
