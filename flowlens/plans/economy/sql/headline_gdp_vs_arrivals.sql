SELECT quarter, year, gdp, tourist_arrivals FROM national_quarters
