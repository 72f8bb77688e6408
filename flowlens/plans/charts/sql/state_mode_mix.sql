SELECT
    *,
    sea / nullif(sea + air + land, 0) * 100 AS sea_pct,
    air / nullif(sea + air + land, 0) * 100 AS air_pct,
    land / nullif(sea + air + land, 0) * 100 AS land_pct
FROM (
    SELECT
        state, year,
        sum(if(type = 'Sea', arrivals, 0))::BIGINT AS sea,
        sum(if(type = 'Air', arrivals, 0))::BIGINT AS air,
        sum(if(type = 'Land', arrivals, 0))::BIGINT AS land,
        sum(if(type IN ('Sea', 'Air', 'Land'), 0, arrivals))::BIGINT AS other
    FROM state_tallies
    GROUP BY ALL
)
