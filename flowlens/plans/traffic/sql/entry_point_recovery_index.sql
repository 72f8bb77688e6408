SELECT
    *,
    first_value(quarter) OVER w AS base_quarter,
    arrivals / nullif(first_value(arrivals) OVER w, 0) * 100 AS arrivals_idx
FROM (SELECT poe, quarter, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY poe ORDER BY quarter)
