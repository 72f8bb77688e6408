SELECT arrivals, date, poe, raw_country AS country
FROM tallies
ORDER BY arrivals DESC, date, poe NULLS LAST, raw_country NULLS LAST
LIMIT 100
