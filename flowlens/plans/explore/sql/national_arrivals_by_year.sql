PIVOT (SELECT 'arrivals' AS measure, 'y' || year AS year, sum(arrivals)::BIGINT AS total FROM tallies GROUP BY ALL)
ON year USING first(total) GROUP BY measure
