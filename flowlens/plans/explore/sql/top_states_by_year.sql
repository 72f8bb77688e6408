SELECT *, dense_rank() OVER (ORDER BY group_total DESC)::INT AS group_rank
FROM (
    SELECT *, sum(arrivals) OVER (PARTITION BY state)::BIGINT AS group_total
    FROM (SELECT state, year, sum(arrivals)::BIGINT AS arrivals FROM state_tallies GROUP BY ALL)
)
QUALIFY group_rank <= 3
