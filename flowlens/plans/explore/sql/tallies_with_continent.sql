SELECT poe, country, date, arrivals, continent_name, short_name AS country_name
FROM tallies LEFT JOIN country_listings USING (country)
