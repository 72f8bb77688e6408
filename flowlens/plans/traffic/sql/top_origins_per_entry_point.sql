SELECT *, dense_rank() OVER (PARTITION BY poe ORDER BY route_total DESC)::INT AS origin_rank
FROM (
    SELECT *, sum(arrivals) OVER (PARTITION BY poe, country)::BIGINT AS route_total
    FROM (SELECT poe, country, year, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
)
QUALIFY origin_rank <= 3
