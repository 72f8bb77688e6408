SELECT quarter, poe, total_arrivals, rank() OVER (PARTITION BY quarter ORDER BY total_arrivals DESC)::INT AS rank, type
FROM (SELECT quarter, poe, sum(arrivals)::BIGINT AS total_arrivals FROM tallies GROUP BY ALL)
LEFT JOIN entry_points USING (poe)
QUALIFY rank <= 10
