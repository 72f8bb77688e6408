SELECT
    file_id, record_no, poe, country, date,
    counts[1] AS arrivals, counts[2] AS arrivals_male, counts[3] AS arrivals_female
FROM delivered_tallies
