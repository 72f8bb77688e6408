SELECT
    year,
    coalesce(continent_name, 'Other') AS region,
    sum(arrivals)::BIGINT AS published_arrivals,
    sum(if(listing > 1, 0, arrivals))::BIGINT AS corrected_arrivals,
    sum(if(listing > 1, arrivals, 0))::BIGINT AS excess
FROM state_tallies LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY continent_name NULLS LAST) AS listing
    FROM country_listings
) USING (country)
WHERE country IS NOT NULL
GROUP BY ALL
