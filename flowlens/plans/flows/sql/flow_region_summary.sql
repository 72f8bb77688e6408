SELECT region, sum(arrivals)::BIGINT AS total_arrivals FROM flows GROUP BY ALL
