-- New ascending longitude positions per file.
WITH ax AS (SELECT DISTINCT rcp, model, member, year, lon, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon_std FROM daily_grid)
SELECT rcp, model, member, year, lon, lon_std,
       CAST(dense_rank() OVER (PARTITION BY rcp, model, member, year ORDER BY lon_std) - 1 AS INTEGER) AS j_new
FROM ax
