SELECT *, rank() OVER (ORDER BY arrivals DESC)::INT AS rank
FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
QUALIFY rank <= 10
