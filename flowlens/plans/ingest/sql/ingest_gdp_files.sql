SELECT * FROM delivered_gdp
