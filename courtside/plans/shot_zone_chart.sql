-- Attempts and makes per 50-unit court cell and season, over distinct actions.
SELECT CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' ||
         lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')
         AS season_year,
       CAST(floor(xLegacy / 50) AS BIGINT) AS x_cell,
       CAST(floor(yLegacy / 50) AS BIGINT) AS y_cell,
       count(*) AS attempts, count(*) FILTER (WHERE shotResult = 'Made') AS makes
FROM (SELECT DISTINCT * FROM play_by_play)
WHERE isFieldGoal = 1
GROUP BY 1, 2, 3
