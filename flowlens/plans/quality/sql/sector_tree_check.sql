WITH reported AS (
    SELECT state, quarter, trimmed_sector AS code, sum(value) AS total
    FROM state_figures
    WHERE trimmed_sector IN (SELECT trim(code, E' \t\r\n') FROM sector_catalog WHERE method = 'production')
    GROUP BY ALL
), below AS (
    SELECT
        state, quarter,
        if(contains(reported.code, '.'), regexp_extract(reported.code, '(?s)^(.*)\.', 1), 'p0') AS code,
        count(*)::INT AS children,
        sum(total)::DECIMAL(20, 3) AS children_value
    FROM reported
    WHERE reported.code <> 'p0'
    GROUP BY 1, 2, 3
)
SELECT
    state, quarter, code AS sector, children, children_value,
    total::DECIMAL(20, 3) AS reported_value,
    (total - children_value)::DECIMAL(20, 3) AS residual
FROM below LEFT JOIN reported USING (state, quarter, code)
