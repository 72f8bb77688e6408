SELECT
    ['year_state', 'year', 'state', 'all'][grouping(year, state) + 1] AS grain,
    year, state, sum(value)::DECIMAL(20, 3) AS value
FROM headline_figures
GROUP BY CUBE (year, state)
HAVING count(*) > 0
