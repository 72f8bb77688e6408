SELECT nullif(t.poe, '') AS poe, quarter, sum(arrivals)::BIGINT AS arrivals
FROM tallies t
WHERE t.poe IS NOT NULL
GROUP BY t.poe, quarter
