WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY state, year ORDER BY total DESC)::INT AS rank
    FROM (
        SELECT state, year, sector, sum(value) AS total
        FROM state_figures SEMI JOIN tourism_sectors USING (sector)
        WHERE year BETWEEN 2020 AND 2023
        GROUP BY ALL
    )
)
SELECT r.state, r.year, r.sector, r.total::DOUBLE AS value, r.rank, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.state = r.state AND p.sector = r.sector AND p.year = r.year - 1
