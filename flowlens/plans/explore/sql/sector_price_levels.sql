SELECT *, nominal / nullif("real", 0) * 100 AS price_index
FROM (
    SELECT
        state, sector, quarter,
        avg(value) FILTER (series = 'abs')::DOUBLE AS "real",
        avg(value) FILTER (series = 'nominal')::DOUBLE AS nominal
    FROM gdp_figures
    WHERE state IS NOT NULL AND sector IS NOT NULL
    GROUP BY ALL
)
WHERE "real" IS NOT NULL AND nominal IS NOT NULL
