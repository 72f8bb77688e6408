SELECT state, quarter, series, sector, value, desc_en FROM gdp_figures JOIN tourism_sectors USING (sector)
