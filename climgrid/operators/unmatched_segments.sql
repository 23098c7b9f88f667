-- Weights rows whose cell is not on the grid.
WITH w AS (SELECT pix_cent_y AS lat, CASE WHEN pix_cent_x = 180.125 THEN -179.875 ELSE pix_cent_x END AS lon, hierid, ISO, areawt FROM segment_weights),
cells AS (SELECT DISTINCT lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon FROM daily_grid)
SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.lat = w.lat AND c.lon = w.lon)
