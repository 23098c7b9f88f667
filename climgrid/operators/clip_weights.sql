-- Weights rows whose lat and lon are each on the grid's axes.
WITH w AS (SELECT pix_cent_y AS lat, CASE WHEN pix_cent_x = 180.125 THEN -179.875 ELSE pix_cent_x END AS lon, hierid, ISO, areawt, popwt, cropwt
           FROM segment_weights)
SELECT * FROM w
WHERE lat IN (SELECT lat FROM daily_grid)
  AND lon IN (SELECT CASE WHEN lon > 180 THEN lon - 360 ELSE lon END FROM daily_grid)
