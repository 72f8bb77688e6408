SELECT
    quarter AS qtr,
    (tourist_arrivals / nullif(lag(tourist_arrivals) OVER w, 0) - 1) * 100 AS tourism_growth,
    (gdp / nullif(lag(gdp) OVER w, 0) - 1) * 100 AS gdp_growth
FROM national_quarters
WINDOW w AS (ORDER BY quarter)
