SELECT * FROM (SELECT poe, country, year, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
QUALIFY arrivals = max(arrivals) OVER (PARTITION BY poe, year)
