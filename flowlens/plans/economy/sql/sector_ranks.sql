SELECT
    year, sector, desc_en, s.value::DOUBLE AS value,
    dense_rank() OVER (PARTITION BY year ORDER BY s.value DESC)::INT AS rank
FROM sector_years s
