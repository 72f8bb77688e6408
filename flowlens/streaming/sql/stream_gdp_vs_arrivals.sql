SELECT state, quarter, gdp, tourist_arrivals FROM state_quarters
