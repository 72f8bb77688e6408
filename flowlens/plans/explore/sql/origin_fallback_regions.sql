SELECT a.country, count(*) AS row_count, coalesce(m.region, 'Other') AS region
FROM visitor_arrivals a LEFT JOIN region_map m ON upper(trim(a.country, E' \t\r\n')) = m.country
GROUP BY ALL
