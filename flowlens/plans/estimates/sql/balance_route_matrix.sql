WITH RECURSIVE routes AS (
    SELECT
        poe, country, base_arrivals,
        sum(target) OVER (PARTITION BY poe) AS poe_target,
        sum(target) OVER (PARTITION BY country) AS country_target
    FROM (
        SELECT
            poe, country,
            sum(arrivals) FILTER (year = 2022)::BIGINT AS base_arrivals,
            sum(arrivals) FILTER (year = 2023) AS target
        FROM route_tallies
        GROUP BY ALL
    )
), scaled AS (
    SELECT *, base_arrivals::DOUBLE AS estimate, 0 AS scalings
    FROM routes
    WHERE base_arrivals > 0 AND poe_target > 0 AND country_target > 0
    UNION ALL
    SELECT * REPLACE (
        estimate * CASE scalings % 2
            WHEN 0 THEN poe_target / sum(estimate) OVER (PARTITION BY poe)
            ELSE country_target / sum(estimate) OVER (PARTITION BY country)
        END AS estimate,
        scalings + 1 AS scalings
    )
    FROM scaled
    WHERE scalings < 20
)
SELECT poe, country, base_arrivals, estimate FROM scaled WHERE scalings = 20
