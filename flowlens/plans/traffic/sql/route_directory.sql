SELECT
    poe, country, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS active_days, count(DISTINCT quarter) AS active_quarters, sum(arrivals)::BIGINT AS arrivals
FROM route_tallies
GROUP BY ALL
