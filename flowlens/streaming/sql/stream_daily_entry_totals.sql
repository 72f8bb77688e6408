SELECT
    poe, date, count(*) AS tallies,
    sum(arrivals)::BIGINT AS arrivals,
    sum(arrivals_male)::BIGINT AS arrivals_male,
    sum(arrivals_female)::BIGINT AS arrivals_female,
    max(received_at) AS last_received
FROM tallies
GROUP BY ALL
