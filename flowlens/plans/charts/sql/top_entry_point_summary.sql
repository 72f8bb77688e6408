SELECT
    'Top POE (2023)' AS title_line,
    poe AS name_line,
    format('{:,}', total) || ' arrivals • ' || type AS meta_line,
    'No entry point received more visitors this year.' AS desc_line
FROM (SELECT poe, sum(arrivals)::BIGINT AS total FROM tallies WHERE year = 2023 GROUP BY ALL)
LEFT JOIN entry_points USING (poe)
QUALIFY total = max(total) OVER ()
