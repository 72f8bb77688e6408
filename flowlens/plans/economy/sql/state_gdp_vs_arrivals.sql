SELECT
    *,
    (gdp / nullif(lag(gdp) OVER w, 0) - 1) * 100 AS gdp_growth_pct,
    (tourist_arrivals / nullif(lag(tourist_arrivals) OVER w, 0) - 1) * 100 AS tourism_growth_pct
FROM state_quarters
WINDOW w AS (PARTITION BY state ORDER BY quarter)
