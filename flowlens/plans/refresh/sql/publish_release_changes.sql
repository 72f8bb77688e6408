WITH first_files AS (
    SELECT min(file_id) AS file_id FROM source_files GROUP BY dataset, file_name, content
), visits AS (
    SELECT unnest([1, 2]) AS edition, poe, country, date, arrivals, arrivals_male, arrivals_female FROM tallies
    UNION ALL
    SELECT 2, poe, country, date, counts[1], coalesce(counts[2], 0), coalesce(counts[3], 0)
    FROM delivered_tallies SEMI JOIN first_files USING (file_id)
), amounts AS (
    SELECT unnest([1, 2]) AS edition, series, quarter, sector, value FROM gdp_figures
    UNION ALL
    SELECT 2, series, quarter, sector, value FROM delivered_gdp SEMI JOIN first_files USING (file_id)
), figures AS (
    SELECT
        edition, 'flow_detail' AS output_name, year, region, country, country_label, poe,
        unnest(['total_arrivals', 'male_arrivals', 'female_arrivals']) AS measure, unnest(counts)::DOUBLE AS figure
    FROM (
        SELECT
            edition, year(date) AS year, coalesce(continent_name, 'Other') AS region, country,
            coalesce(short_name, country) AS country_label, poe,
            [sum(arrivals), sum(arrivals_male), sum(arrivals_female)] AS counts
        FROM visits JOIN entry_points USING (poe) LEFT JOIN country_listings USING (country)
        WHERE state IS NOT NULL AND country IS NOT NULL
        GROUP BY ALL
    )
    UNION ALL BY NAME
    SELECT
        edition, 'headline_gdp_vs_arrivals' AS output_name, year(quarter) AS year, quarter,
        unnest(['gdp', 'tourist_arrivals']) AS measure, unnest([gdp::DOUBLE, arrivals::DOUBLE]) AS figure
    FROM (
        SELECT edition, quarter, coalesce(sum(value), 0) AS gdp
        FROM amounts WHERE series = 'abs' AND sector = 'p0' GROUP BY ALL
    ) JOIN (
        SELECT edition, date_trunc('quarter', date)::DATE AS quarter, sum(arrivals) AS arrivals FROM visits GROUP BY ALL
    ) USING (edition, quarter)
    UNION ALL BY NAME
    SELECT
        edition, 'sector_ranks' AS output_name, year, sector,
        unnest(['value', 'rank']) AS measure, unnest([total::DOUBLE, place::DOUBLE]) AS figure
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY edition, year ORDER BY total DESC) AS place
        FROM (
            SELECT edition, year(quarter) AS year, sector, sum(value) AS total
            FROM amounts JOIN tourism_sectors USING (sector)
            WHERE year(quarter) BETWEEN 2020 AND 2023 AND value IS NOT NULL AND desc_en IS NOT NULL
            GROUP BY ALL
        )
    )
)
SELECT
    output_name, year::INT AS year, quarter, region, country, country_label, poe, sector, measure,
    max(figure) FILTER (edition = 1) AS old_value,
    max(figure) FILTER (edition = 2) AS new_value
FROM figures
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
