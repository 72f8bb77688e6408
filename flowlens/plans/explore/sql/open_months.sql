SELECT * FROM (SELECT poe, month, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
WHERE arrivals > 0
