-- Each job's output path and input template.
WITH ind(variable, indicator) AS (VALUES ('tasmax', 'hot_days'), ('tasmin', 'frost_days'),
                                         ('tas', 'seasonal_mean')),
lev(agglev, aggwt) AS (VALUES ('hierid', 'areawt'), ('ISO', 'areawt'), ('grid025', NULL)),
s AS (SELECT DISTINCT model, member FROM daily_grid)
SELECT indicator, pername, model, member, agglev,
       variable || '/' || indicator || '/' || rcp || '/' || agglev || '/' || pername || '/'
         || model || '_' || member || '.nc' AS out_path,
       rcp || '/' || model || '/' || member || '/day_' || rcp || '_' || member || '_' || model
         || '_{year}.nc4' AS in_template
FROM s CROSS JOIN ind CROSS JOIN period_defs CROSS JOIN lev
