SELECT t.poe, raw_country AS country, date, arrivals, state, e.poe IS NOT NULL AS matched
FROM tallies t LEFT JOIN entry_points e ON t.poe = e.poe
