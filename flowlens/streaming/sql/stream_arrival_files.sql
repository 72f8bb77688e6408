SELECT date_trunc('month', date)::DATE AS month, poe, count(*) AS records, sum(counts[1])::BIGINT AS arrivals
FROM delivered_tallies
WHERE file_id IN (SELECT min(file_id) FROM source_files WHERE dataset = 'arrivals' GROUP BY file_name, content)
GROUP BY ALL
