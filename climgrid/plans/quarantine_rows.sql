-- Delivered rows failing validation, with the first failed rule.
SELECT * FROM (
  SELECT rcp, model, member, year, day, lat, lon, source_file, ingested_at, CASE
    WHEN rcp IS NULL OR model IS NULL OR member IS NULL OR year IS NULL OR month IS NULL
         OR day IS NULL OR lat IS NULL OR lon IS NULL THEN 'null_key'
    WHEN day < 1 OR day > 366 THEN 'bad_day'
    WHEN month < 1 OR month > 12 THEN 'bad_month'
    WHEN lat * 8 <> floor(lat * 8) OR ((lat * 8) % 2 + 2) % 2 <> 1
         OR lon * 8 <> floor(lon * 8) OR ((lon * 8) % 2 + 2) % 2 <> 1 THEN 'off_grid'
    WHEN abs(lat) > 90 THEN 'bad_lat' END AS reason
  FROM daily_grid)
WHERE reason IS NOT NULL
