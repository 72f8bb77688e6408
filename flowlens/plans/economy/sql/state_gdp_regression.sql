SELECT
    state,
    count(*)::INT AS quarters,
    regr_slope(gdp, tourist_arrivals) AS slope,
    regr_intercept(gdp, tourist_arrivals) AS intercept,
    CASE WHEN count(DISTINCT gdp) > 1 THEN corr(gdp, tourist_arrivals) ** 2 END AS r_squared
FROM state_quarters
GROUP BY state
HAVING count(*) >= 3 AND count(DISTINCT tourist_arrivals) > 1
