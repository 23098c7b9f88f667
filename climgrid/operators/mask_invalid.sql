-- Every delivered row with invalid measures as NULL.
SELECT rcp, model, member, year, day, lat, lon,
       CASE WHEN (CAST(tas AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tas < 1e30 AND tas > '-inf'::DOUBLE) THEN tas END AS tas, CASE WHEN (CAST(tasmin AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmin < 1e30 AND tasmin > '-inf'::DOUBLE) THEN tasmin END AS tasmin, CASE WHEN (CAST(tasmax AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmax < 1e30 AND tasmax > '-inf'::DOUBLE) THEN tasmax END AS tasmax
FROM daily_grid
