SELECT
    poe,
    sum(if(quarter(date) = 1, arrivals, 0))::BIGINT AS q1,
    sum(if(quarter(date) = 2, arrivals, 0))::BIGINT AS q2,
    sum(if(quarter(date) = 3, arrivals, 0))::BIGINT AS q3,
    sum(if(quarter(date) = 4, arrivals, 0))::BIGINT AS q4
FROM tallies
GROUP BY ALL
