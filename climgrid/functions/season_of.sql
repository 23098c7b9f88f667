-- Meteorological season of each month of each model's file-years.
SELECT DISTINCT model, year, month,
       CASE WHEN month IN (12, 1, 2) THEN 'DJF' WHEN month IN (3, 4, 5) THEN 'MAM'
            WHEN month IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season
FROM daily_grid WHERE month BETWEEN 1 AND 12
