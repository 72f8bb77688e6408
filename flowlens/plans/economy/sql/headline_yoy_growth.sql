WITH output AS (
    SELECT *, (gdp / nullif(lag(gdp, 4) OVER (ORDER BY quarter), 0) - 1) * 100 AS gdp_yoy_pct
    FROM (SELECT quarter, sum(value)::DOUBLE AS gdp FROM headline_figures GROUP BY ALL)
), visitors AS (
    SELECT *, (total / nullif(lag(total, 4) OVER (ORDER BY quarter), 0) - 1) * 100 AS tourism_yoy_pct
    FROM (SELECT quarter, year, sum(arrivals)::BIGINT AS total FROM tallies GROUP BY ALL)
)
SELECT quarter, year, gdp, total AS tourist_arrivals, gdp_yoy_pct, tourism_yoy_pct
FROM output JOIN visitors USING (quarter)
