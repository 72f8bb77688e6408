SELECT *, sum(arrivals) OVER (PARTITION BY state, year)::BIGINT AS state_total
FROM (SELECT poe, year, sum(arrivals)::BIGINT AS arrivals, state FROM state_tallies GROUP BY ALL)
