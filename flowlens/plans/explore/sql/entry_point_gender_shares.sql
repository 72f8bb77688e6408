SELECT
    *,
    arrivals_male / nullif(arrivals_male + arrivals_female, 0) * 100 AS arrivals_male_pct,
    arrivals_female / nullif(arrivals_male + arrivals_female, 0) * 100 AS arrivals_female_pct
FROM (
    SELECT poe, sum(arrivals_male)::BIGINT AS arrivals_male, sum(arrivals_female)::BIGINT AS arrivals_female
    FROM tallies
    GROUP BY ALL
)
