SELECT
    'visitor_arrivals' AS export_name, date, count(*) AS row_count, coalesce(sum(arrivals), 0)::DECIMAL(30, 3) AS amount
FROM parsed_arrivals
GROUP BY ALL
UNION ALL
SELECT 'gdp_quarterly', date, count(*), coalesce(sum(value), 0)::DECIMAL(30, 3)
FROM parsed_gdp
GROUP BY ALL
