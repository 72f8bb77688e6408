SELECT
    date,
    unnest(['arrivals', 'arrivals_male', 'arrivals_female']) AS measure,
    unnest([sum(arrivals), sum(arrivals_male), sum(arrivals_female)])::BIGINT AS total
FROM tallies
GROUP BY date
