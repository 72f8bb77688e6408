SELECT
    poe, raw_country AS country, date,
    coalesce(p.arrivals, arrivals_male + arrivals_female, 0) AS arrivals, p.arrivals IS NULL AS completed
FROM parsed_arrivals p
WHERE date IS NOT NULL
