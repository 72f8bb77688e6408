SELECT *, format('{} via {} ({}): {:,} arrivals', country, poe, year, arrivals) AS tooltip
FROM (SELECT poe, country, year, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
