-- Density and missing values of every file-year.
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
SELECT rcp, model, member, year,
       CAST(count(DISTINCT day) AS INTEGER) AS n_days,
       CAST(count(DISTINCT (lat, lon)) AS INTEGER) AS n_cells,
       count(*) AS n_rows,
       count(*) = count(DISTINCT day) * count(DISTINCT (lat, lon)) AS dense,
       count(CASE WHEN NOT coalesce((CAST(tas AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tas < 1e30 AND tas > '-inf'::DOUBLE), FALSE) THEN 1 END) AS missing_tas,
       count(CASE WHEN NOT coalesce((CAST(tasmin AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmin < 1e30 AND tasmin > '-inf'::DOUBLE), FALSE) THEN 1 END) AS missing_tasmin,
       count(CASE WHEN NOT coalesce((CAST(tasmax AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmax < 1e30 AND tasmax > '-inf'::DOUBLE), FALSE) THEN 1 END) AS missing_tasmax
FROM current GROUP BY rcp, model, member, year
