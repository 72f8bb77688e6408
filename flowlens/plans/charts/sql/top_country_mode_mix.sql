WITH mix AS (
    SELECT
        country_label, super_region,
        sum(if(type = 'Sea', total, 0))::BIGINT AS sea,
        sum(if(type = 'Air', total, 0))::BIGINT AS air,
        sum(if(type = 'Land', total, 0))::BIGINT AS land
    FROM (SELECT * FROM mode_bars QUALIFY total_country = max(total_country) OVER ())
    GROUP BY ALL
)
SELECT
    *,
    sea + air + land AS total_sum,
    sea / nullif(total_sum, 0) * 100 AS sea_pct,
    air / nullif(total_sum, 0) * 100 AS air_pct,
    land / nullif(total_sum, 0) * 100 AS land_pct,
    'Top Country (All Regions)' AS title_line,
    country_label AS name_line,
    format('{:,} arrivals (all segments)', total_sum) AS meta_line,
    CASE WHEN total_sum <> 0 THEN format(
        'Sea {:.1f}% • Air {:.1f}% • Land {:.1f}%',
        round(1000 * sea / total_sum) / 10, round(1000 * air / total_sum) / 10, round(1000 * land / total_sum) / 10
    ) END AS pct_line
FROM mix
