SELECT
    *,
    sum(arrivals) OVER (PARTITION BY poe)::BIGINT AS total,
    100 * arrivals / nullif(total, 0) AS share_pct,
    format('{:.1f}%', round(1000 * arrivals / nullif(total, 0))::BIGINT / 10) AS label
FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
