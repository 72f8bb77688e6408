SELECT
    poe, country,
    sum(arrivals)::BIGINT AS total_arrivals,
    sum(arrivals_male)::BIGINT AS male_arrivals,
    sum(arrivals_female)::BIGINT AS female_arrivals
FROM route_tallies
GROUP BY ALL
