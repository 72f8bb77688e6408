SELECT max(total)::BIGINT AS global_max
FROM (SELECT sum(coalesce(arrivals, 0)) AS total FROM parsed_arrivals GROUP BY poe, year(date))
