-- Team rows per season and season type of the rebuilt game-log table.
WITH chosen AS (
  SELECT DISTINCT SEASON_YEAR, season_type, response_id, fetched_at
  FROM team_game_logs WHERE error IS NULL
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SEASON_YEAR, season_type
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM chosen) WHERE rn = 1
),
flags AS (
  SELECT response_id,
         bool_or(AVAILABLE_FLAG IS NOT NULL AND TRY_CAST(trim(AVAILABLE_FLAG) AS DOUBLE) IS NULL) AS bad
  FROM team_game_logs WHERE error IS NULL GROUP BY response_id
),
loaded AS (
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
       CAST(CASE WHEN f.bad THEN 0 ELSE coalesce(TRY_CAST(trunc(TRY_CAST(trim(o.AVAILABLE_FLAG) AS DOUBLE)) AS INTEGER), 0) END AS INTEGER) AS available_flag,
       CASE WHEN o.season_type = 'Playoffs' THEN '0' ELSE '1' END AS regular_season,
       CASE WHEN o.season_type = 'Playoffs' THEN '1' ELSE '0' END AS playoffs
  FROM team_game_logs o
  JOIN winners w ON o.SEASON_YEAR IS NOT DISTINCT FROM w.SEASON_YEAR
                AND o.season_type = w.season_type AND o.response_id = w.response_id
  JOIN flags f ON f.response_id = o.response_id
  WHERE o.error IS NULL
)
SELECT season_year, playoffs, count(*) AS count FROM loaded GROUP BY season_year, playoffs
