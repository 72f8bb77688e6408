SELECT
    poe, country, date,
    sum(arrivals)::BIGINT AS arrivals,
    sum(arrivals_male)::BIGINT AS arrivals_male,
    sum(arrivals_female)::BIGINT AS arrivals_female,
    NULL::BIGINT AS revision_id
FROM route_tallies ANTI JOIN winning_revisions USING (poe, country, date)
GROUP BY ALL
UNION ALL
SELECT poe, country, date, arrivals, arrivals_male, arrivals_female, revision_id FROM winning_revisions WHERE op = 'set'
