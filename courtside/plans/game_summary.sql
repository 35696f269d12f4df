-- Date, teams, score and periods of every game with a home and an away log row.
WITH flags AS (
  SELECT response_id,
         bool_or(AVAILABLE_FLAG IS NOT NULL AND TRY_CAST(trim(AVAILABLE_FLAG) AS DOUBLE) IS NULL) AS bad
  FROM team_game_logs WHERE error IS NULL GROUP BY response_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL
),
logs AS (
  SELECT o.SEASON_YEAR AS season_year,
         o.TEAM_ID AS team_id,
         o.TEAM_ABBREVIATION AS team_abbreviation,
         o.TEAM_NAME AS team_name,
         o.GAME_ID AS game_id,
         o.GAME_DATE AS game_date,
         o.MATCHUP AS matchup,
         o.WL AS wl,
         o.MIN AS min,
         o.FGM AS fgm,
         o.FGA AS fga,
         o.FG_PCT AS fg_pct,
         o.FG3M AS fg3m,
         o.FG3A AS fg3a,
         o.FTM AS ftm,
         o.FTA AS fta,
         o.OREB AS oreb,
         o.DREB AS dreb,
         o.REB AS reb,
         o.AST AS ast,
         o.TOV AS tov,
         o.STL AS stl,
         o.BLK AS blk,
         o.PF AS pf,
         o.PTS AS pts,
         o.PLUS_MINUS AS plus_minus,
         CASE WHEN o.season_type = 'Playoffs' THEN '1' ELSE '0' END AS playoffs
  FROM ranked o WHERE o.rn = 1
),
per AS (SELECT gameId AS game_id, max(period) AS periods FROM play_by_play GROUP BY gameId)
SELECT h.game_id, h.game_date, h.season_year, h.playoffs, h.team_id AS home_team_id,
       a.team_id AS away_team_id, h.pts AS home_pts, a.pts AS away_pts, p.periods,
       p.periods > 4 AS overtime
FROM logs h JOIN logs a ON a.game_id = h.game_id AND a.matchup LIKE '% @ %'
LEFT JOIN per p ON p.game_id = h.game_id
WHERE h.matchup LIKE '% vs. %'
