SELECT *, row_number() OVER (ORDER BY country, arrivals DESC, poe) AS position
FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
