WITH yearly AS (
    SELECT state, year, country, sum(arrivals)::BIGINT AS total
    FROM state_tallies
    WHERE country IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT state, year, country, coalesce(total, 0) AS arrivals, coalesce(earlier, 0) AS previous_arrivals
    FROM yearly
    FULL JOIN (SELECT state, year + 1 AS year, country, total AS earlier FROM yearly) USING (state, year, country)
)
SELECT *, 100 * (arrivals - previous_arrivals) / nullif(sum(previous_arrivals) OVER w, 0) AS contribution_pct
FROM paired
WHERE year BETWEEN 2021 AND 2023
WINDOW w AS (PARTITION BY state, year)
