SELECT country, count(*) AS row_count, upper(trim(country, E' \t\r\n')) AS code FROM visitor_arrivals GROUP BY country
