SELECT *, rank() OVER (PARTITION BY year ORDER BY arrivals DESC) AS rank
FROM (SELECT poe, year, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
