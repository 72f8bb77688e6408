SELECT *, (gdp / nullif(lag(gdp, 4) OVER (PARTITION BY state ORDER BY quarter), 0) - 1) * 100 AS yoy_pct
FROM (SELECT state, quarter, sum(value)::DOUBLE AS gdp FROM headline_figures WHERE state IS NOT NULL GROUP BY ALL)
