WITH output AS (
    SELECT quarter, sum(coalesce(value, 0))::DOUBLE AS gdp_tourism_value
    FROM gdp_figures
    WHERE trimmed_sector IN (SELECT trim(sector, E' \t\r\n') FROM tourism_sectors)
    GROUP BY ALL
)
SELECT
    year(quarter) || 'Q' || quarter(quarter) AS qtr,
    last_day(quarter + INTERVAL 2 MONTH) AS date,
    gdp_tourism_value,
    tourism_arrivals,
    (gdp_tourism_value / nullif(lag(gdp_tourism_value) OVER w, 0) - 1) * 100 AS gdp_tourism_growth_pct,
    (tourism_arrivals / nullif(lag(tourism_arrivals) OVER w, 0) - 1) * 100 AS tourism_growth_pct
FROM output JOIN (SELECT quarter, sum(arrivals)::BIGINT AS tourism_arrivals FROM tallies GROUP BY ALL) USING (quarter)
WINDOW w AS (ORDER BY quarter)
