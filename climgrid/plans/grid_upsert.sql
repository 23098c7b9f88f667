-- The merged table: one current row per key, values as stored.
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
SELECT rcp, model, member, year, day, lat, lon, month, time, tas, tasmin, tasmax,
       source_file, ingested_at
FROM current
