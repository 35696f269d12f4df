-- Team totals counted from distinct actions that differ from the current game logs.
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
c AS (
  SELECT gameId AS game_id, teamId AS team_id,
         count(*) FILTER (WHERE isFieldGoal = 1) AS fga,
         count(*) FILTER (WHERE actionType = 'Made Shot') AS fgm,
         count(*) FILTER (WHERE actionType = 'Free Throw') AS fta,
         count(*) FILTER (WHERE actionType = 'Free Throw' AND shotResult = 'Made') AS ftm,
         count(*) FILTER (WHERE actionType = 'Turnover') AS tov,
         CAST(sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0) WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS BIGINT) AS pts
  FROM (SELECT DISTINCT * FROM play_by_play) GROUP BY gameId, teamId
),
j AS (SELECT c.*, l.fga AS l_fga, l.fgm AS l_fgm, l.fta AS l_fta, l.ftm AS l_ftm, l.tov AS l_tov,
             l.pts AS l_pts
      FROM c JOIN logs l ON l.game_id = c.game_id AND l.team_id = c.team_id),
long AS (
  SELECT game_id, team_id, 'fga' AS stat, fga AS from_actions, l_fga AS from_log FROM j
  UNION ALL SELECT game_id, team_id, 'fgm', fgm, l_fgm FROM j
  UNION ALL SELECT game_id, team_id, 'fta', fta, l_fta FROM j
  UNION ALL SELECT game_id, team_id, 'ftm', ftm, l_ftm FROM j
  UNION ALL SELECT game_id, team_id, 'tov', tov, l_tov FROM j
  UNION ALL SELECT game_id, team_id, 'pts', pts, l_pts FROM j
)
SELECT game_id, team_id, stat, CAST(from_actions AS BIGINT) AS from_actions,
       CAST(from_log AS BIGINT) AS from_log
FROM long WHERE from_log IS NULL OR from_actions <> from_log
