SELECT
    poe,
    date + 1 AS closed_from,
    coalesce(next_active - 1, horizon) AS closed_to,
    (closed_to - date)::INT AS days,
    next_active IS NOT NULL AS reopened
FROM (
    SELECT
        *,
        lead(date) OVER (PARTITION BY poe ORDER BY date) AS next_active,
        (SELECT max(date) FROM tallies) AS horizon
    FROM daily_loads SEMI JOIN entry_points USING (poe)
    WHERE arrivals > 0
)
WHERE days >= 30
