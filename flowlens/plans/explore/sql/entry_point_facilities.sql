SELECT poe, sum(arrivals)::BIGINT AS arrivals, type, CASE type
    WHEN 'Air' THEN 'Airport' WHEN 'Sea' THEN 'Seaport' WHEN 'Land' THEN 'Land crossing' ELSE 'Entry point'
END AS facility
FROM daily_loads LEFT JOIN entry_points USING (poe)
GROUP BY ALL
