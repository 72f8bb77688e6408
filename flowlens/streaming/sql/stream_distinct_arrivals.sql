SELECT DISTINCT poe, country, date, arrivals, arrivals_male, arrivals_female
FROM visitor_arrivals
WHERE date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL
