SELECT *, dense_rank() OVER (ORDER BY total_country DESC)::INT AS country_rank
FROM mode_bars
QUALIFY country_rank <= 3
