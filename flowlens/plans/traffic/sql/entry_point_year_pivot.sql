SELECT *, y2023 - y2020 AS change
FROM (
    SELECT
        poe,
        sum(if(year = 2020, arrivals, 0))::BIGINT AS y2020,
        sum(if(year = 2021, arrivals, 0))::BIGINT AS y2021,
        sum(if(year = 2022, arrivals, 0))::BIGINT AS y2022,
        sum(if(year = 2023, arrivals, 0))::BIGINT AS y2023
    FROM tallies
    WHERE poe IS NOT NULL AND year BETWEEN 2020 AND 2023
    GROUP BY ALL
)
