WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY total_arrivals DESC)::INT AS rank
    FROM (SELECT year, poe, sum(arrivals)::BIGINT AS total_arrivals FROM tallies GROUP BY ALL)
    WHERE year BETWEEN 2020 AND 2023
)
SELECT r.*, p.rank AS previous_rank, type, state
FROM ranked r
LEFT JOIN ranked p ON p.poe IS NOT DISTINCT FROM r.poe AND p.year = r.year - 1
LEFT JOIN entry_points e ON e.poe = r.poe
WHERE r.rank <= 10
