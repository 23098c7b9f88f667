-- Each file-year attached to every period of its rcp listing its year.
WITH f AS (SELECT DISTINCT rcp, model, member, year FROM daily_grid),
py AS (SELECT DISTINCT rcp, pername, y AS year FROM period_defs, unnest(years) AS u(y))
SELECT f.rcp, f.model, f.member, f.year, py.pername FROM f JOIN py USING (rcp, year)
