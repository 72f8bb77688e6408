SELECT state, quarter, series, trimmed_sector AS sector, value
FROM gdp_figures
WHERE trimmed_sector IN (SELECT trim(sector, E' \t\r\n') FROM tourism_sectors)
