SELECT nullif(poe, '') AS poe, nullif(raw_country, '') AS country, date, arrivals, arrivals_male, arrivals_female
FROM parsed_arrivals
