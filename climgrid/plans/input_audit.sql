-- Expected and present yearly inputs per variable and scenario-period.
WITH s AS (SELECT DISTINCT rcp, model, member FROM daily_grid
           UNION SELECT DISTINCT rcp, model, member FROM file_catalog),
py AS (SELECT DISTINCT rcp, pername, y AS year FROM period_defs, unnest(years) AS u(y)
       WHERE y IS NOT NULL),
v(variable) AS (VALUES ('tas'), ('tasmin'), ('tasmax')),
p AS (SELECT DISTINCT rcp, model, member, year, 'tas' AS variable FROM daily_grid WHERE (CAST(tas AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tas < 1e30 AND tas > '-inf'::DOUBLE)
      UNION SELECT DISTINCT rcp, model, member, year, 'tasmin' FROM daily_grid WHERE (CAST(tasmin AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmin < 1e30 AND tasmin > '-inf'::DOUBLE)
      UNION SELECT DISTINCT rcp, model, member, year, 'tasmax' FROM daily_grid WHERE (CAST(tasmax AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND tasmax < 1e30 AND tasmax > '-inf'::DOUBLE)),
e AS (SELECT v.variable, s.rcp, py.pername, s.model, s.member, py.year
      FROM s JOIN py USING (rcp) CROSS JOIN v)
SELECT e.variable, e.rcp, e.pername, e.model, e.member,
       CAST(count(DISTINCT e.year) AS INTEGER) AS n_expected,
       CAST(count(DISTINCT p.year) AS INTEGER) AS n_present,
       coalesce(list_sort(list(DISTINCT e.year) FILTER (WHERE p.year IS NULL)), []::INTEGER[])
         AS missing_years,
       count(DISTINCT p.year) = count(DISTINCT e.year) AS complete
FROM e LEFT JOIN p ON p.variable = e.variable AND p.rcp = e.rcp AND p.model = e.model
                  AND p.member = e.member AND p.year = e.year
GROUP BY e.variable, e.rcp, e.pername, e.model, e.member
