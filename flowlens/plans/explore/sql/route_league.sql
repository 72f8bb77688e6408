SELECT *, dense_rank() OVER (ORDER BY arrivals DESC) AS rank
FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
