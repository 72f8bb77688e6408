SELECT
    poe, total_arrivals, type, state, coalesce(regexp_replace(state, '_', ' '), '') AS state_clean,
    rank() OVER (ORDER BY total_arrivals DESC)::INT AS rank
FROM (SELECT poe, sum(arrivals)::BIGINT AS total_arrivals FROM tallies WHERE year = 2023 GROUP BY ALL)
LEFT JOIN entry_points USING (poe)
QUALIFY rank <= 10
