SELECT *, (arrivals / nullif(lag(arrivals) OVER (PARTITION BY country ORDER BY quarter), 0) - 1) * 100 AS qoq_pct
FROM (SELECT country, quarter, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE country IS NOT NULL GROUP BY ALL)
