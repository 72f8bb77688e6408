SELECT year, quarter, date, poe, country, arrivals, arrivals_male, arrivals_female FROM tallies
