WITH segments AS (
    SELECT *, sum(total) OVER (PARTITION BY country)::BIGINT AS total_country
    FROM (
        SELECT country, type, sum(arrivals)::BIGINT AS total
        FROM tallies LEFT JOIN entry_points USING (poe)
        WHERE country IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    *,
    dense_rank() OVER (ORDER BY total_country DESC, country)::INT AS bar_position,
    (sum(total) OVER w - total)::BIGINT AS stack_start,
    (sum(total) OVER w)::BIGINT AS stack_end
FROM segments
WINDOW w AS (PARTITION BY country ORDER BY list_position(['Sea', 'Air', 'Land'], type) NULLS LAST, type NULLS LAST)
