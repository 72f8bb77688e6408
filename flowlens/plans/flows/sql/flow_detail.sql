SELECT
    year, region, country, country_label, poe, state,
    sum(arrivals)::BIGINT AS total_arrivals,
    sum(arrivals_male)::BIGINT AS male_arrivals,
    sum(arrivals_female)::BIGINT AS female_arrivals
FROM flows
GROUP BY ALL
