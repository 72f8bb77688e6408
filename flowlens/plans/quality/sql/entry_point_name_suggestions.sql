SELECT poe, row_count, suggestion, distance
FROM (SELECT poe, count(*) AS row_count FROM visitor_arrivals ANTI JOIN entry_points USING (poe) GROUP BY ALL)
LEFT JOIN name_repairs USING (poe)
WHERE poe IS NOT NULL
