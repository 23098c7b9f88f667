-- Population weights with area-weight backups per segment and per region.
WITH w AS (SELECT pix_cent_y AS lat, CASE WHEN pix_cent_x = 180.125 THEN -179.875 ELSE pix_cent_x END AS lon, hierid, ISO, popwt, areawt FROM segment_weights),
flags AS (SELECT hierid, coalesce(max(CASE WHEN popwt > 0 THEN 1 ELSE 0 END), 0) AS pos
          FROM w GROUP BY hierid)
SELECT lat, lon, w.hierid, ISO, popwt, areawt,
       CASE WHEN popwt > 0 THEN popwt ELSE areawt END AS w_segment,
       CASE WHEN pos = 1 THEN popwt ELSE areawt END AS w_region
FROM w JOIN flags USING (hierid)
