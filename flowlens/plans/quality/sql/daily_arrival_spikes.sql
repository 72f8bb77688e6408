SELECT *, (count(*) OVER w)::INT AS history_days, median(arrivals) OVER w AS baseline
FROM daily_loads
WINDOW w AS (PARTITION BY poe ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_days >= 7 AND baseline > 0 AND arrivals > 5 * baseline
