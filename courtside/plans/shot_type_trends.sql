-- Share of a season's shots and success rate of each exact subtype, over distinct actions.
WITH per_type AS (
  SELECT CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' ||
           lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')
           AS season_year,
         subType AS sub_type, count(*) AS attempts,
         count(*) FILTER (WHERE shotResult = 'Made') AS makes
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE isFieldGoal = 1 AND subType IS NOT NULL
  GROUP BY 1, 2
)
SELECT season_year, sub_type, attempts,
       CAST(attempts AS DOUBLE) / sum(attempts) OVER (PARTITION BY season_year) AS share,
       CAST(makes AS DOUBLE) / attempts AS fg_pct
FROM per_type
