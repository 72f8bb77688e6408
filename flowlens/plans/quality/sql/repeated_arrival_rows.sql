SELECT
    poe, country, date, arrivals, arrivals_male, arrivals_female,
    count(*) AS copies,
    min(received_at) AS first_received,
    max(received_at) AS last_received,
    (count(*) - 1) * coalesce(
        regexp_extract(trim(arrivals, E' \t\r\n'), '^([+-]?\d{1,12})(\.\d+)?$', 1).nullif('')::BIGINT, 0
    ) AS excess_arrivals
FROM visitor_arrivals
GROUP BY poe, country, date, arrivals, arrivals_male, arrivals_female
HAVING count(*) > 1
