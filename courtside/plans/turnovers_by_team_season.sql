-- Distinct turnover rows per season, team and exact subtype.
SELECT CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' ||
         lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')
         AS season_year,
       teamId AS team_id, subType AS subtype, count(*) AS count
FROM (SELECT DISTINCT * FROM play_by_play)
WHERE actionType = 'Turnover'
GROUP BY 1, 2, 3
