WITH ${spreads}
SELECT curve_date, count(*) AS curves, count(*) FILTER (spread < 0) AS inverted_curves,
    count(*) FILTER (spread >= 0 AND spread < 0.1) AS flat_curves, inverted_curves / curves AS inverted_share,
    count(*) FILTER (spread < 0 AND previous >= 0) AS newly_inverted, median(spread) AS median_spread
FROM (SELECT *, lag(spread) OVER (PARTITION BY curve_id ORDER BY curve_date) AS previous FROM spreads)
GROUP BY curve_date
