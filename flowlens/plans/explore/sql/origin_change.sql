SELECT *, last_year - first_year AS change
FROM (
    SELECT
        country,
        sum(if(year = 2020, arrivals, 0))::BIGINT AS first_year,
        sum(if(year = 2023, arrivals, 0))::BIGINT AS last_year
    FROM tallies
    WHERE country IS NOT NULL
    GROUP BY ALL
)
