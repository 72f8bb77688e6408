SELECT poe, sum(arrivals)::BIGINT AS arrivals, left(poe, 15) AS label FROM daily_loads GROUP BY poe
