SELECT
    *,
    row_number() OVER w AS position,
    (sum(arrivals) OVER w)::BIGINT AS cumulative_arrivals,
    sum(arrivals) OVER w / sum(arrivals) OVER (PARTITION BY year) AS cumulative_share
FROM (SELECT year, poe, sum(arrivals)::BIGINT AS arrivals FROM tallies WHERE poe IS NOT NULL GROUP BY ALL)
WHERE arrivals > 0
WINDOW w AS (PARTITION BY year ORDER BY arrivals DESC, poe)
