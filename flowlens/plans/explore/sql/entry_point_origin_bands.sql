SELECT
    poe, country, arrivals,
    arrivals / total AS share, (running - arrivals) / total AS band_start, running / total AS band_end
FROM (
    SELECT
        *,
        nullif(sum(arrivals) OVER (PARTITION BY poe), 0) AS total,
        sum(arrivals) OVER (PARTITION BY poe ORDER BY arrivals DESC, country) AS running
    FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
)
