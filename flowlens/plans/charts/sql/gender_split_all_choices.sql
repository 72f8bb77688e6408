WITH offered AS (
    SELECT year, unnest(['All', coalesce(super_region, 'Others')]) AS choice, arrivals_male, arrivals_female
    FROM tallies LEFT JOIN super_region_codes ON raw_country = super_region_codes.country
    WHERE year BETWEEN 2020 AND 2023
), totals AS (
    SELECT year, choice, 'Male' AS gender, sum(arrivals_male)::BIGINT AS total FROM offered GROUP BY ALL
    UNION ALL
    SELECT year, choice, 'Female', sum(arrivals_female)::BIGINT FROM offered GROUP BY ALL
)
SELECT *, round(100 * total / grand_total) AS pct, format('{:.1f}%', pct) AS pct_label
FROM (SELECT *, sum(total) OVER (PARTITION BY year, choice)::BIGINT AS grand_total FROM totals WHERE total > 0)
WHERE choice IN ('All', 'Asia', 'Europe', 'Others')
