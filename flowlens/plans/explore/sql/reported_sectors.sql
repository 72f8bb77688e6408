SELECT DISTINCT state, series, sector FROM gdp_quarterly
