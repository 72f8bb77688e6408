SELECT *, format('{:,}', arrivals) AS label
FROM (SELECT poe, year, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
