SELECT
    quarter AS qtr,
    tourist_arrivals / nullif(first_value(tourist_arrivals) OVER w, 0) * 100 AS arrivals_idx,
    gdp / nullif(first_value(gdp) OVER w, 0) * 100 AS gdp_idx
FROM national_quarters
WINDOW w AS (ORDER BY quarter)
