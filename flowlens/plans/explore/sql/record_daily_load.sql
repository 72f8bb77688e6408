SELECT max(arrivals) AS global_max FROM daily_loads
