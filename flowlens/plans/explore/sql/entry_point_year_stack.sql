SELECT *, (sum(arrivals) OVER w - arrivals)::BIGINT AS stack_start, (sum(arrivals) OVER w)::BIGINT AS stack_end
FROM (SELECT poe, year, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY poe ORDER BY year)
