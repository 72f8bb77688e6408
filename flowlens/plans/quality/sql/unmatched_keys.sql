SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY key_value) AS position
FROM (
    SELECT 'poe' AS dimension, poe AS key_value, count(*) AS row_count, sum(arrivals)::BIGINT AS arrivals
    FROM tallies ANTI JOIN entry_points USING (poe)
    GROUP BY ALL
    UNION ALL
    SELECT 'country', country, count(*), sum(arrivals)::BIGINT
    FROM tallies ANTI JOIN country_listings USING (country)
    GROUP BY ALL
)
WHERE key_value IS NOT NULL
