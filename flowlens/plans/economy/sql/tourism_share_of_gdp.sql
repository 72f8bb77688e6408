WITH tourism AS (
    SELECT state, quarter, sum(value)::DOUBLE AS total
    FROM state_figures
    WHERE trimmed_sector IN (SELECT trim(sector, E' \t\r\n') FROM tourism_sectors)
    GROUP BY ALL
)
SELECT state, quarter, gdp, coalesce(total, 0) AS tourism_gdp, tourism_gdp / nullif(gdp, 0) * 100 AS share_pct
FROM (SELECT state, quarter, sum(value)::DOUBLE AS gdp FROM state_figures WHERE trimmed_sector = 'p0' GROUP BY ALL)
LEFT JOIN tourism USING (state, quarter)
