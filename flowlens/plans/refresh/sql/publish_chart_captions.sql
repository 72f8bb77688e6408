WITH busiest AS (
    SELECT * FROM (SELECT year, poe, sum(arrivals)::BIGINT AS total FROM tallies GROUP BY ALL)
    WHERE year BETWEEN 2020 AND 2023
    QUALIFY total = max(total) OVER (PARTITION BY year)
), mixes AS (
    SELECT
        choice, country_label, super_region,
        sum(if(type = 'Sea', total, 0)) AS sea,
        sum(if(type = 'Air', total, 0)) AS air,
        sum(if(type = 'Land', total, 0)) AS land
    FROM (
        SELECT * FROM (SELECT unnest(['All', super_region]) AS choice, * FROM mode_bars)
        QUALIFY total_country = max(total_country) OVER (PARTITION BY choice)
    )
    GROUP BY ALL
), genders AS (
    SELECT year, choice, sum(arrivals_male) AS male, sum(arrivals_female) AS female
    FROM (
        SELECT year, unnest(['All', coalesce(super_region, 'Others')]) AS choice, arrivals_male, arrivals_female
        FROM tallies LEFT JOIN super_region_codes ON raw_country = super_region_codes.country
    )
    WHERE year BETWEEN 2020 AND 2023 AND choice IN ('All', 'Asia', 'Europe', 'Others')
    GROUP BY ALL
)
SELECT
    'entry_points' AS chart, year, NULL AS choice, NULL AS super_region,
    'Top POE (' || year || ')' AS title_line,
    poe AS name_line,
    format('{:,}', total) || ' arrivals • ' || type AS meta_line,
    NULL AS pct_line,
    'No entry point received more visitors this year.' AS desc_line
FROM busiest LEFT JOIN entry_points USING (poe)
UNION ALL
SELECT
    'modes', NULL, choice, super_region,
    'Top Country (' || if(choice = 'All', 'All Regions', choice) || ')',
    country_label,
    format('{:,} arrivals (all segments)', whole),
    CASE WHEN whole <> 0 THEN format(
        'Sea {:.1f}% • Air {:.1f}% • Land {:.1f}%',
        round(1000 * sea / whole) / 10, round(1000 * air / whole) / 10, round(1000 * land / whole) / 10
    ) END,
    NULL
FROM (SELECT *, (sea + air + land)::BIGINT AS whole FROM mixes)
UNION ALL
SELECT
    'gender', year, choice, NULL, NULL, NULL, NULL,
    CASE WHEN male > 0 AND female > 0 THEN format(
        'Male {:.1f}% • Female {:.1f}%', round(100 * male / (male + female)), round(100 * female / (male + female))
    ) END,
    NULL
FROM genders
WHERE male > 0 OR female > 0
