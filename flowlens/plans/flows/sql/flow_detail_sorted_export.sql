SELECT row_number() OVER (ORDER BY year, region, total_arrivals DESC, country, country_label, poe) AS position, *
FROM (
    SELECT year, region, country, country_label, poe, state, sum(arrivals)::BIGINT AS total_arrivals
    FROM flows
    GROUP BY ALL
)
