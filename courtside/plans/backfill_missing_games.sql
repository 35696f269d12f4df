-- Actions of listed games that have no landed action at all.
WITH games AS (
  SELECT DISTINCT GAME_ID AS game_id FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL
),
todo AS (SELECT game_id FROM games g
         WHERE NOT EXISTS (SELECT 1 FROM play_by_play p WHERE p.gameId = g.game_id)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_game_id
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_docs WHERE error IS NULL AND game IS NOT NULL) WHERE rn = 1
),
acts AS (
  SELECT l.game.gameId AS game_id, unnest(l.game.actions) AS a
  FROM latest l
  WHERE l.request_game_id IN (SELECT game_id FROM todo)
)
SELECT game_id,
       a.actionNumber AS action_number,
       a.clock AS clock,
       a.period AS period,
       a.teamId AS team_id,
       a.teamTricode AS team_tricode,
       a.personId AS person_id,
       a.playerName AS player_name,
       a.playerNameI AS player_name_i,
       a.xLegacy AS x_legacy,
       a.yLegacy AS y_legacy,
       a.shotDistance AS shot_distance,
       a.shotResult AS shot_result,
       a.isFieldGoal AS is_field_goal,
       a.scoreHome AS score_home,
       a.scoreAway AS score_away,
       a.pointsTotal AS points_total,
       a.location AS location,
       a.description AS description,
       a.actionType AS action_type,
       a.subType AS sub_type,
       a.videoAvailable AS video_available,
       a.shotValue AS shot_value,
       a.actionId AS action_id
FROM acts
