-- Weights with lat/lon coordinates and the 180.125 column relabelled.
SELECT pix_cent_y AS lat, CASE WHEN pix_cent_x = 180.125 THEN -179.875 ELSE pix_cent_x END AS lon, hierid, ISO, areawt, popwt, cropwt
FROM segment_weights
