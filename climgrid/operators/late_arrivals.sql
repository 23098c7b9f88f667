-- Rows that arrived more than a day after their file's first row.
WITH t0 AS (SELECT source_file, min(ingested_at) AS t0 FROM daily_grid GROUP BY source_file)
SELECT source_file, rcp, model, member, year, day, lat, lon, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(t0)) / 1000000) AS BIGINT) AS lag_seconds
FROM daily_grid JOIN t0 USING (source_file)
WHERE epoch_us(ingested_at) - epoch_us(t0) > 86400000000
