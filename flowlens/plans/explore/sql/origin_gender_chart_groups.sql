SELECT country, count(*) AS row_count, coalesce(c.super_region, 'Others') AS super_region
FROM visitor_arrivals LEFT JOIN super_region_codes c USING (country)
GROUP BY ALL
