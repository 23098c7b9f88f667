-- Calendar seen in the grid and declared in the catalog, per model and year.
WITH y AS (
  SELECT model, year, CAST(max(day) AS INTEGER) AS n_steps,
         CAST(count(DISTINCT CASE WHEN time IS NULL THEN day END) AS INTEGER) AS n_null_time
  FROM daily_grid GROUP BY model, year),
d AS (SELECT model, CASE WHEN count(DISTINCT calendar) = 1 THEN min(calendar) END AS declared
      FROM file_catalog GROUP BY model)
SELECT model, year, n_steps, n_null_time,
       CASE n_steps WHEN 360 THEN '360_day' WHEN 366 THEN 'leap'
                    WHEN 365 THEN 'noleap_or_standard' ELSE 'other' END AS calendar_seen,
       declared
FROM y LEFT JOIN d USING (model)
