WITH judged AS (
    SELECT coalesce(arrivals, 0) AS visitors, coalesce(matches, 1) AS times, CASE
        WHEN date IS NULL THEN 'bad_date' WHEN state IS NULL THEN 'no_state' WHEN country IS NULL THEN 'no_country'
        ELSE 'kept'
    END AS fate
    FROM parsed_arrivals
    LEFT JOIN entry_points USING (poe)
    LEFT JOIN (SELECT country, count(*) AS matches FROM country_listings GROUP BY ALL) USING (country)
), entries AS (
    SELECT 'input' AS stage, 1 AS weight, visitors FROM judged
    UNION ALL SELECT fate, 1, visitors FROM judged
    UNION ALL SELECT 'extra_matches', times - 1, visitors FROM judged WHERE fate = 'kept'
    UNION ALL SELECT 'published', times, visitors FROM judged WHERE fate = 'kept'
    UNION ALL SELECT unnest(['input', 'bad_date', 'no_state', 'no_country', 'kept', 'extra_matches', 'published']), 0, 0
)
SELECT stage, sum(weight)::BIGINT AS row_count, sum(weight * visitors)::BIGINT AS arrivals FROM entries GROUP BY ALL
