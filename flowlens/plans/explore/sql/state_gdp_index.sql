SELECT *, gdp / nullif(first_value(gdp) OVER (PARTITION BY state ORDER BY quarter), 0) * 100 AS gdp_idx
FROM (SELECT state, quarter, sum(value)::DOUBLE AS gdp FROM headline_figures WHERE state IS NOT NULL GROUP BY ALL)
