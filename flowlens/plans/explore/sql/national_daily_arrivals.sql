SELECT date, sum(arrivals)::BIGINT AS total_arrivals FROM tallies GROUP BY ALL
