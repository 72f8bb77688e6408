SELECT *, y2023 - y2020 AS change
FROM (
    SELECT
        desc_en,
        max(value::DOUBLE) FILTER (year = 2020) AS y2020,
        max(value::DOUBLE) FILTER (year = 2021) AS y2021,
        max(value::DOUBLE) FILTER (year = 2022) AS y2022,
        max(value::DOUBLE) FILTER (year = 2023) AS y2023
    FROM sector_years
    GROUP BY ALL
)
