-- Teams of every player in every season, with distinct games.
SELECT personId AS person_id, CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' || lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') AS season_year, teamId AS team_id,
       count(DISTINCT gameId) AS games
FROM play_by_play WHERE personId <> 0 GROUP BY 1, 2, 3
