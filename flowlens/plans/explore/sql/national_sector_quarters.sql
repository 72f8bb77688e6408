SELECT series, sector, quarter, sum(coalesce(value, 0))::DOUBLE AS value FROM gdp_figures GROUP BY ALL
