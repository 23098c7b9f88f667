-- Stored longitudes of each model with their -180..180 value.
SELECT DISTINCT model, lon, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon_std FROM daily_grid
