PIVOT (SELECT state, 'y' || year AS year, sum(value)::DECIMAL(20, 3) AS value FROM headline_figures GROUP BY ALL)
ON year USING first(value) GROUP BY state
