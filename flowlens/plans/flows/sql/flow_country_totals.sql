SELECT country, country_label, poe, state, sum(arrivals)::BIGINT AS total_arrivals FROM flows GROUP BY ALL
