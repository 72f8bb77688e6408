SELECT
    year, cell_size,
    (floor(lat / cell_size) * cell_size)::INT AS cell_lat,
    (floor(long / cell_size) * cell_size)::INT AS cell_long,
    count(DISTINCT poe) AS points,
    sum(arrivals)::BIGINT AS arrivals
FROM tallies JOIN (SELECT *, unnest([1, 4, 16]) AS cell_size FROM located_points) USING (poe)
WHERE abs(lat) <= 90 AND abs(long) <= 180
GROUP BY ALL
