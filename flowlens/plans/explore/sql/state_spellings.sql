SELECT state, count(*) AS row_count, coalesce(regexp_replace(state, '_', ' '), '') AS state_clean
FROM gdp_quarterly
GROUP BY state
