SELECT
    quarter, type, sum(arrivals)::BIGINT AS arrivals,
    CASE type WHEN 'Sea' THEN 1 WHEN 'Air' THEN 2 WHEN 'Land' THEN 3 ELSE 4 END AS position
FROM tallies LEFT JOIN entry_points USING (poe)
WHERE poe IS NOT NULL
GROUP BY ALL
