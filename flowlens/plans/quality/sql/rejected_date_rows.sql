SELECT
    source_table,
    if(coalesce(trim(date, E' \t\r\n'), '') = '', 'missing', 'unparseable') AS reason,
    date AS date_text, poe, country, arrivals, series, sector, value, state
FROM (
    SELECT 'visitor_arrivals' AS source_table, * FROM visitor_arrivals
    UNION ALL BY NAME
    SELECT 'gdp_quarterly' AS source_table, * FROM gdp_quarterly
)
WHERE try_cast(date AS DATE) IS NULL OR date NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR date < '0001'
