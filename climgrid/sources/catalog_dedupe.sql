-- One current catalog entry per exact path.
SELECT path, file_id, rcp, model, member, year, variables, status, revision, delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC NULLS LAST,
                                   file_id DESC NULLS LAST) AS rn FROM file_catalog)
WHERE rn = 1
