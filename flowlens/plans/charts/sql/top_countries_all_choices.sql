SELECT *, dense_rank() OVER (PARTITION BY choice ORDER BY total_country DESC)::INT AS country_rank
FROM (SELECT unnest(['All', super_region]) AS choice, * FROM mode_bars)
QUALIFY country_rank <= 3
