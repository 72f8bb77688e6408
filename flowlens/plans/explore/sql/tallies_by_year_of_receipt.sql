SELECT year(date)::INT AS year, year(received_at)::INT AS year_received, count(*) AS row_count
FROM parsed_arrivals
GROUP BY ALL
