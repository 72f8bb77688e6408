WITH once AS (
    SELECT
        poe,
        nullif(upper(trim(country, E' \t\r\n')), '') AS country,
        try_cast(date AS DATE) AS date,
        coalesce(regexp_extract(
            trim(COLUMNS('^(arrivals.*)$'), E' \t\r\n'), '^([+-]?\d{1,12})(\.\d+)?$', 1
        ).nullif('')::BIGINT, 0) AS '\1'
    FROM (SELECT DISTINCT * EXCLUDE received_at FROM visitor_arrivals) raw
    WHERE raw.date SIMILAR TO '\d{4}-\d\d-\d\d' AND raw.date >= '0001'
), revised AS (
    SELECT * FROM once ANTI JOIN winning_revisions USING (poe, country, date)
    UNION ALL
    SELECT poe, country, date, arrivals, arrivals_male, arrivals_female FROM winning_revisions WHERE op = 'set'
), chosen AS (
    SELECT * FROM country_listings
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY continent_name NULLS LAST, country_name NULLS LAST) = 1
)
SELECT
    year(date)::INT AS year,
    coalesce(continent_name, 'Other') AS region,
    country,
    coalesce(short_name, country) AS country_label,
    e.poe,
    state,
    sum(arrivals)::BIGINT AS total_arrivals,
    sum(arrivals_male)::BIGINT AS male_arrivals,
    sum(arrivals_female)::BIGINT AS female_arrivals
FROM revised
LEFT JOIN name_repairs USING (poe)
LEFT JOIN chosen USING (country)
JOIN entry_points e ON e.poe = coalesce(suggestion, revised.poe)
WHERE date IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
