SELECT poe, raw_country AS country, date, arrivals FROM tallies WHERE year = 2023
