SELECT
    year, coalesce(region_map.region, 'Other') AS region, country, country AS country_label, poe, state,
    sum(arrivals)::BIGINT AS total_arrivals
FROM state_tallies LEFT JOIN region_map USING (country)
WHERE country IS NOT NULL
GROUP BY ALL
