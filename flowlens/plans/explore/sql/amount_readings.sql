SELECT
    value, count(*) AS row_count,
    regexp_extract(trim(value, E' \t\r\n'), '^[+-]?\d{1,12}(\.\d+)?$').nullif('')::DECIMAL(20, 3) AS amount
FROM gdp_quarterly
GROUP BY value
