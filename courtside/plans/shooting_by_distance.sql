-- League shooting by season and distance band, over distinct actions.
WITH shots AS (
  SELECT CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' ||
           lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')
           AS season_year,
         CASE WHEN shotDistance IS NULL THEN NULL
              WHEN shotDistance <= 3 THEN '0-3' WHEN shotDistance <= 9 THEN '4-9'
              WHEN shotDistance <= 15 THEN '10-15' WHEN shotDistance <= 22 THEN '16-22'
              ELSE '23+' END AS band,
         shotResult = 'Made' AS made, shotValue
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE isFieldGoal = 1
)
SELECT season_year, band, count(*) AS attempts, count(*) FILTER (WHERE made) AS makes,
       CAST(count(*) FILTER (WHERE made) AS DOUBLE) / count(*) AS fg_pct,
       CAST(sum(CASE WHEN made THEN shotValue ELSE 0 END) AS DOUBLE) / count(*) AS points_per_attempt
FROM shots WHERE band IS NOT NULL
GROUP BY season_year, band
