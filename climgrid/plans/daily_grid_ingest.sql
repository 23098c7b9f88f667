-- Landed rows: current rows passing validation, masked, longitudes standardized.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rcp, model, member, year, day, lat, lon
      ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
               month DESC NULLS LAST, time DESC NULLS LAST, i DESC NULLS LAST,
               j DESC NULLS LAST, tas DESC NULLS LAST, tasmin DESC NULLS LAST,
               tasmax DESC NULLS LAST) AS rn
    FROM daily_grid)
  WHERE rn = 1)
SELECT rcp, model, member, year, month, day, time, lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon,
       CASE WHEN (CAST(tas AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tas < 1e30 AND tas > '-inf'::DOUBLE) THEN tas END AS tas, CASE WHEN (CAST(tasmin AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmin < 1e30 AND tasmin > '-inf'::DOUBLE) THEN tasmin END AS tasmin, CASE WHEN (CAST(tasmax AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmax < 1e30 AND tasmax > '-inf'::DOUBLE) THEN tasmax END AS tasmax,
       source_file, ingested_at
FROM current
WHERE rcp IS NOT NULL AND model IS NOT NULL AND member IS NOT NULL AND year IS NOT NULL
  AND month IS NOT NULL AND day IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND day BETWEEN 1 AND 366 AND month BETWEEN 1 AND 12
