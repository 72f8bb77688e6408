WITH origins AS (
    SELECT DISTINCT country, coalesce(continent_name, 'Other') AS region, arrivals
    FROM (SELECT country, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE country IS NOT NULL GROUP BY ALL)
    LEFT JOIN country_listings USING (country)
)
SELECT
    o.*,
    CASE WHEN contains(o.region, 'Asia') OR o.region = 'ASEAN' THEN 'Asia'
        WHEN o.region = 'Europe' THEN 'Europe' ELSE 'Others' END AS by_region,
    CASE WHEN contains(m.region, 'Asia') OR m.region = 'ASEAN' THEN 'Asia'
        WHEN m.region = 'Europe' THEN 'Europe' ELSE 'Others' END AS by_fallback,
    coalesce(super_region, 'Others') AS by_code,
    by_region = by_fallback AND by_region = by_code AS agree
FROM origins o LEFT JOIN region_map m USING (country) LEFT JOIN super_region_codes USING (country)
