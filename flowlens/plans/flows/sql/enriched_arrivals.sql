WITH chosen AS (
    SELECT * FROM country_listings
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY continent_name NULLS LAST, country_name NULLS LAST) = 1
)
SELECT
    date, t.poe, t.country, arrivals, e.poe IS NOT NULL AS poe_matched, state, type,
    c.country IS NOT NULL AS country_matched,
    coalesce(continent_name, 'Other') AS region,
    coalesce(short_name, t.country) AS country_label
FROM tallies t LEFT JOIN entry_points e ON t.poe = e.poe LEFT JOIN chosen c ON t.country = c.country
