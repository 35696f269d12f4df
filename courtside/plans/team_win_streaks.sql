-- Longest winning streak per team and season, and the date it began.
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
o AS (
  SELECT season_year, team_id, game_date, game_id, coalesce(wl = 'W', false) AS win,
         sum(CASE WHEN coalesce(wl = 'W', false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY season_year, team_id ORDER BY game_date NULLS FIRST, game_id NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks
  FROM logs
),
st AS (
  SELECT season_year, team_id, breaks, count(*) AS length,
         arg_min(game_date, (game_date, game_id)) AS start
  FROM o WHERE win GROUP BY 1, 2, 3
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season_year, team_id
                                               ORDER BY length DESC, breaks) AS rn FROM st)
  WHERE rn = 1
),
teams AS (SELECT DISTINCT season_year, team_id FROM logs)
SELECT t.season_year, t.team_id, CAST(coalesce(b.length, 0) AS BIGINT) AS longest_streak,
       b.start AS streak_start_date
FROM teams t LEFT JOIN best b ON b.season_year IS NOT DISTINCT FROM t.season_year
                             AND b.team_id IS NOT DISTINCT FROM t.team_id
