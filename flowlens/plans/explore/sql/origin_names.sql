SELECT DISTINCT country, arrivals, country_name, coalesce(short_name, country) AS label
FROM (SELECT country, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE country IS NOT NULL GROUP BY ALL)
LEFT JOIN country_listings USING (country)
