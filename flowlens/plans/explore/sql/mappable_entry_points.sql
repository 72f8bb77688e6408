SELECT poe, lat, long, type FROM located_points WHERE type IS NOT NULL
