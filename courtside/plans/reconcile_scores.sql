-- Greatest running scores against the home and away PTS of the current game logs.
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
pbp AS (SELECT gameId AS game_id, max(TRY_CAST(trim(scoreHome) AS BIGINT)) AS pbp_home, max(TRY_CAST(trim(scoreAway) AS BIGINT)) AS pbp_away
        FROM play_by_play GROUP BY gameId),
lg AS (SELECT game_id, max(CASE WHEN matchup LIKE '% vs. %' THEN pts END) AS log_home,
              max(CASE WHEN matchup LIKE '% @ %' THEN pts END) AS log_away
       FROM logs GROUP BY game_id)
SELECT coalesce(p.game_id, l.game_id) AS game_id, p.pbp_home, p.pbp_away, l.log_home, l.log_away,
       coalesce(p.pbp_home = l.log_home AND p.pbp_away = l.log_away, false) AS matches
FROM pbp p FULL OUTER JOIN lg l ON l.game_id = p.game_id
