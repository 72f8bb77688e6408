SELECT poe, sum(arrivals)::BIGINT AS arrivals_total, lat, long, type, state
FROM tallies JOIN located_points USING (poe)
WHERE year = 2023
GROUP BY ALL
