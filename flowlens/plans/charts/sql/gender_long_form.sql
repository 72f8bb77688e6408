SELECT year, poe, country, gender, sum(visitors)::BIGINT AS total
FROM (
    SELECT *, unnest(['Male', 'Female']) AS gender, unnest([arrivals_male, arrivals_female]) AS visitors
    FROM route_tallies
)
GROUP BY ALL
HAVING total > 0
