SELECT spelling, row_count, continent_name, CASE
    WHEN contains(continent_name, 'Asia') OR continent_name = 'ASEAN' THEN 'Asia'
    WHEN continent_name = 'Europe' THEN 'Europe'
    ELSE 'Others'
END AS super_region
FROM (SELECT country AS spelling, count(*) AS row_count FROM visitor_arrivals GROUP BY ALL)
LEFT JOIN country_listings ON upper(trim(spelling, E' \t\r\n')) = country AND country <> ''
