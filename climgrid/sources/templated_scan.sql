-- Files each scenario-period must read, per period year.
WITH s AS (SELECT DISTINCT rcp, model, member FROM file_catalog),
py AS (SELECT DISTINCT rcp, pername, y AS year FROM period_defs, unnest(years) AS u(y)
       WHERE y IS NOT NULL),
top AS (SELECT rcp, model, member, year, max(revision) AS revision FROM file_catalog
        GROUP BY rcp, model, member, year),
f AS (SELECT DISTINCT c.rcp, c.model, c.member, c.year, c.path FROM file_catalog c
      JOIN top USING (rcp, model, member, year, revision))
SELECT DISTINCT s.rcp, s.model, s.member, py.pername, py.year, f.path
FROM s JOIN py USING (rcp)
LEFT JOIN f ON f.rcp = s.rcp AND f.model = s.model AND f.member = s.member AND f.year = py.year
