SELECT state, year, arrivals, dense_rank() OVER (ORDER BY total DESC, state) AS position
FROM (
    SELECT *, sum(arrivals) OVER (PARTITION BY state) AS total
    FROM (SELECT state, year, sum(arrivals)::BIGINT AS arrivals FROM state_tallies GROUP BY ALL)
)
