SELECT state, quarter, series, sector, value FROM gdp_figures WHERE series = 'abs' AND sector = 'p0'
