SELECT
    *,
    sum(arrivals) OVER (PARTITION BY year, poe)::BIGINT AS poe_total,
    sum(arrivals) OVER (PARTITION BY year, country)::BIGINT AS country_total,
    sum(arrivals) OVER (PARTITION BY year)::BIGINT AS year_total,
    arrivals / nullif(poe_total, 0) * 100 AS poe_share_pct,
    arrivals / nullif(country_total, 0) * 100 AS country_share_pct,
    arrivals / nullif(year_total, 0) * 100 AS year_share_pct
FROM (SELECT year, poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
