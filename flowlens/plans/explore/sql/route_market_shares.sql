SELECT *, sum(arrivals) OVER ()::BIGINT AS total, arrivals / nullif(total, 0) * 100 AS share_pct
FROM (SELECT poe, country, sum(arrivals)::BIGINT AS arrivals FROM route_tallies GROUP BY ALL)
