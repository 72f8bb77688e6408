WITH detail AS (
    SELECT year, region, country, country_label, poe, sum(arrivals) AS total FROM flows GROUP BY ALL
), tourism_quarters AS (
    SELECT quarter FROM gdp_figures WHERE trimmed_sector IN (SELECT trim(sector, E' \t\r\n') FROM tourism_sectors)
)
SELECT 'flow_detail' AS output_name, count(*) AS row_count, coalesce(sum(total), 0)::BIGINT AS arrivals_total
FROM detail
UNION ALL
SELECT 'flow_country_totals', count(DISTINCT (country, country_label, poe)), coalesce(sum(total), 0)::BIGINT
FROM detail
UNION ALL
SELECT 'flow_region_summary', count(DISTINCT region), coalesce(sum(total), 0)::BIGINT FROM detail
UNION ALL
SELECT 'sector_gdp_vs_arrivals', count(DISTINCT quarter), coalesce(sum(arrivals), 0)::BIGINT
FROM tallies SEMI JOIN tourism_quarters USING (quarter)
UNION ALL
SELECT 'headline_gdp_vs_arrivals', count(*), coalesce(sum(tourist_arrivals), 0)::BIGINT FROM national_quarters
UNION ALL
SELECT 'sector_ranks', count(*), NULL FROM sector_years
UNION ALL
SELECT 'sector_change', count(DISTINCT desc_en), NULL FROM sector_years
