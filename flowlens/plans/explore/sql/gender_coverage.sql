SELECT poe, year, round(100 * sum(arrivals_male + arrivals_female) / nullif(sum(arrivals), 0)) AS covered_pct
FROM tallies
GROUP BY ALL
