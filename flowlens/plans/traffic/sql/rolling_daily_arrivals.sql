SELECT
    *,
    sum(arrivals) OVER (PARTITION BY poe ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS last_7_days,
    sum(arrivals) OVER (PARTITION BY poe ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)::BIGINT AS last_28_days,
    sum(arrivals) OVER (PARTITION BY poe, year(date) ORDER BY date)::BIGINT AS year_to_date
FROM daily_loads
