-- Catalog paths against grid source files: presence flags, declared and seen variables.
WITH declared AS (
  SELECT path, list_sort(list_distinct(flatten(list(variables)))) AS variables_declared
  FROM file_catalog GROUP BY path),
seen AS (
  SELECT source_file AS path,
         bool_or(tas IS NOT NULL) AS has_tas,
         bool_or(tasmin IS NOT NULL) AS has_tasmin,
         bool_or(tasmax IS NOT NULL) AS has_tasmax
  FROM daily_grid GROUP BY source_file)
SELECT coalesce(d.path, s.path) AS path,
       d.path IS NOT NULL AS in_catalog,
       s.path IS NOT NULL AS in_grid,
       d.variables_declared,
       list_sort(list_filter(
         [CASE WHEN s.has_tas THEN 'tas' END,
          CASE WHEN s.has_tasmin THEN 'tasmin' END,
          CASE WHEN s.has_tasmax THEN 'tasmax' END], lambda x: x IS NOT NULL)) AS variables_seen
FROM declared d FULL JOIN seen s ON d.path = s.path
