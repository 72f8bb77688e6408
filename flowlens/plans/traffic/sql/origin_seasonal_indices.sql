WITH monthly AS (
    SELECT country, month, sum(arrivals)::BIGINT AS total FROM tallies WHERE country IS NOT NULL GROUP BY ALL
), series AS (
    SELECT country, month, coalesce(total, 0) AS level
    FROM (
        SELECT country, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM monthly
        GROUP BY country
    ) LEFT JOIN monthly USING (country, month)
), trends AS (
    SELECT *, (
        sum(level) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
        + (lag(level, 6) OVER w + lead(level, 6) OVER w) / 2
    ) / 12 AS trend
    FROM series
    WINDOW w AS (PARTITION BY country ORDER BY month)
)
SELECT country, month_of_year, years, mean / nullif(avg(mean) OVER (PARTITION BY country), 0) AS seasonal_index
FROM (
    SELECT country, month(month)::INT AS month_of_year, count(*)::INT AS years, avg(level / trend) AS mean
    FROM trends
    WHERE trend > 0
    GROUP BY ALL
)
