SELECT
    CASE grouping(year, region, state)
        WHEN 0 THEN 'year_region_state' WHEN 1 THEN 'year_region' WHEN 2 THEN 'year_state'
        WHEN 5 THEN 'region' WHEN 6 THEN 'state' ELSE 'all'
    END AS grain,
    year, region, state, sum(arrivals)::BIGINT AS total_arrivals
FROM flows
GROUP BY GROUPING SETS ((year, region, state), (year, region), (year, state), (region), (state), ())
HAVING count(*) > 0
