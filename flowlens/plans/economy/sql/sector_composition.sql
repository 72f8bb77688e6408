SELECT
    year, sector, desc_en, s.value::DOUBLE AS value,
    s.value::DOUBLE / total AS share,
    (running - s.value)::DOUBLE / total AS band_start,
    running::DOUBLE / total AS band_end
FROM (
    SELECT *, nullif(sum(value) OVER (PARTITION BY year), 0)::DOUBLE AS total, sum(value) OVER (
        PARTITION BY year
        ORDER BY list_position(['p6.1.2', 'p6.2.4', 'p6.2.1', 'p7.2.3', 'p7.1.2', 'p6.3.1'], sector) NULLS LAST, sector
    ) AS running
    FROM sector_years
) s
