SELECT poe, year, sum(arrivals)::BIGINT AS arrivals_total, lat, long, type, state
FROM tallies JOIN located_points USING (poe)
WHERE year BETWEEN 2020 AND 2023
GROUP BY ALL
