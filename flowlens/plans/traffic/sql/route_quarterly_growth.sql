SELECT
    poe, country,
    year(quarter) || 'Q' || quarter(quarter) AS qtr,
    last_day(quarter + INTERVAL 2 MONTH) AS quarter_end,
    arrivals,
    (arrivals / nullif(lag(arrivals) OVER w, 0) - 1) * 100 AS qoq_pct,
    (arrivals / nullif(lag(arrivals, 4) OVER w, 0) - 1) * 100 AS yoy_pct
FROM (SELECT poe, country, quarter, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
WINDOW w AS (PARTITION BY poe, country ORDER BY quarter)
