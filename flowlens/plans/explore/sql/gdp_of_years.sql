SELECT state, quarter, series, sector, value FROM gdp_figures WHERE year BETWEEN 2020 AND 2023
