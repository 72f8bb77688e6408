SELECT
    poe,
    year(date)::INT AS year,
    count(*) AS row_count,
    count(*) FILTER (gap IS NULL) AS incomplete_rows,
    count(*) FILTER (gap <> 0) AS mismatched_rows,
    coalesce(sum(abs(gap)), 0)::BIGINT AS absolute_gap
FROM (SELECT *, arrivals - arrivals_male - arrivals_female AS gap FROM parsed_arrivals)
WHERE date IS NOT NULL AND poe IS NOT NULL
GROUP BY ALL
HAVING incomplete_rows + mismatched_rows > 0
