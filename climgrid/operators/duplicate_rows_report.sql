-- Exact repeats and conflicting keys per file-year.
WITH t AS (SELECT rcp, model, member, year, count(*) AS n_rows FROM daily_grid
           GROUP BY rcp, model, member, year),
d AS (SELECT DISTINCT * FROM daily_grid),
k AS (SELECT rcp, model, member, year, day, lat, lon, count(*) AS n FROM d
      GROUP BY rcp, model, member, year, day, lat, lon)
SELECT rcp, model, member, year, n_rows, n_rows - CAST(sum(n) AS BIGINT) AS n_exact_repeats,
       count(CASE WHEN n > 1 THEN 1 END) AS n_conflicting_keys
FROM t JOIN k USING (rcp, model, member, year)
GROUP BY rcp, model, member, year, n_rows
