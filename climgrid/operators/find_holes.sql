-- Missing values strictly inside the latitude band, per slice, variable and cell.
WITH current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rcp, model, member, year, day, lat, lon
      ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
               month DESC NULLS LAST, time DESC NULLS LAST, i DESC NULLS LAST,
               j DESC NULLS LAST, tas DESC NULLS LAST, tasmin DESC NULLS LAST,
               tasmax DESC NULLS LAST) AS rn
    FROM daily_grid)
  WHERE rn = 1),
long AS (
  SELECT rcp, model, member, year, day, 'tas' AS variable, i, j, lat, lon, tas AS v FROM current
  UNION ALL
  SELECT rcp, model, member, year, day, 'tasmin', i, j, lat, lon, tasmin FROM current
  UNION ALL
  SELECT rcp, model, member, year, day, 'tasmax', i, j, lat, lon, tasmax FROM current)
SELECT rcp, model, member, year, day, variable, i, j, lat, lon
FROM long
WHERE NOT coalesce((CAST(v AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND v < 1e30 AND v > '-inf'::DOUBLE), FALSE) AND lat > -85 AND lat < 85
