-- Every job of the product axes.
WITH ind(variable, indicator) AS (VALUES ('tasmax', 'hot_days'), ('tasmin', 'frost_days'),
                                         ('tas', 'seasonal_mean')),
lev(agglev, aggwt) AS (VALUES ('hierid', 'areawt'), ('ISO', 'areawt'), ('grid025', NULL)),
s AS (SELECT DISTINCT model, member FROM daily_grid)
SELECT variable, indicator, rcp, pername, years, model, member, agglev, aggwt
FROM s CROSS JOIN ind CROSS JOIN period_defs CROSS JOIN lev
