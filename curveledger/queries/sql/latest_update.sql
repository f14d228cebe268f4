WITH ${logged}, curves AS (SELECT DISTINCT curve_id FROM run_events), ${latest_updates}
SELECT * FROM latest_updates
